"""DataFrame operators: deduplication, ordered scans, rules, rewards,
event time, words and audits."""
