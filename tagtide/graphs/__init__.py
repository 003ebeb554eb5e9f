"""Graph analytics on the feed: hashtag co-occurrence and reblogs between accounts."""
