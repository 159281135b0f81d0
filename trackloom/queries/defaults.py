"""Default settings for the built-in queries."""

from datetime import datetime

from trackloom.settings import CrawlSettings

# A 16-shard run at the end of January 2024 that may reuse the caches of an earlier 4-shard run.
SETTINGS = CrawlSettings(now=datetime(2024, 1, 31), shards=16, earlier_shards=4)

# Number of batches an input table is split into for jobs that load incrementally.
N_LOADS = 3
