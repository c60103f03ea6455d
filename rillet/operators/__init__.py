"""DataFrame -> DataFrame operators: ratings, reports, scores, words, tweets, models."""
