"""Reports over the feed and the stores: audits, rule tuning, fraud patterns and estimates."""
