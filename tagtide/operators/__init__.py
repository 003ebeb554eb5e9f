"""Composable DataFrame transformations that do not depend on input paths."""
