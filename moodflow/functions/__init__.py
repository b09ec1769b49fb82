"""Column functions: text cleaning, hashtags, scoring, time buckets, records."""
