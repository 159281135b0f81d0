"""Crawl run configuration: reference time, sharding, resume window and cache TTL."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

SHARD_TAG_FORMAT = "shard_%d_of_%d"


@dataclass(frozen=True)
class CrawlSettings:
    """Settings for a single crawl run.

    Attributes:
        now: The run's reference time as a naive local datetime. Passed explicitly so that runs are reproducible.
        shards: Number of shards that the pairs are distributed across.
        shard_index: The shard to process, or None for all shards.
        earlier_shards: Shard count of an earlier run whose caches may be reused; 0 disables reuse.
        resume_window: Pairs logged within this window are skipped.
        cache_life: Time to live (TTL) of responses in this run's cache.
        done_sources: Log sources that mark a pair as completed. None means any source, including failures and skips.
        search_url: URL of the timetable site's search page.
    """

    now: datetime
    shards: int = 1
    shard_index: int | None = None
    earlier_shards: int = 0
    resume_window: timedelta = timedelta(days=7)
    cache_life: timedelta = timedelta(days=14)
    done_sources: tuple[str, ...] | None = None
    search_url: str = "https://timetable.example/search"

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError(f"the shard count must be at least 1, not {self.shards}")
        if self.shard_index is not None and self.shard_index not in range(self.shards):
            raise ValueError(
                f"the shard index must be from 0 to {self.shards - 1}, not {self.shard_index}"
            )
        if self.earlier_shards < 0:
            raise ValueError(
                f"the earlier shard count cannot be negative: {self.earlier_shards}"
            )
        if self.now.tzinfo is not None:
            raise ValueError(
                "the clock must be a local time without a zone, like the times in the log"
            )

    @property
    def own_shards(self) -> range:
        """The shard indices assigned to this run."""
        if self.shard_index is None:
            return range(self.shards)
        return range(self.shard_index, self.shard_index + 1)

    @property
    def own_shard_tags(self) -> list[str]:
        return [SHARD_TAG_FORMAT % (shard, self.shards) for shard in self.own_shards]

    @property
    def recent_after(self) -> datetime:
        """The resume cutoff: rows logged after this time are inside the resume window."""
        return self.now - self.resume_window

    @property
    def unexpired_after(self) -> datetime:
        """The cache cutoff: responses fetched after this time have not expired."""
        return self.now - self.cache_life
