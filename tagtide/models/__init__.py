"""Scorer evaluation, sentiment classification, hashtag suggestion and topic modelling."""
