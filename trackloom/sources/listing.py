"""File listing with shell-style glob patterns.

Spark's own listing silently skips names that start with a dot or an underscore, which would drop entire shards from a
merge. Patterns are therefore matched here, against directory listings from the session's Hadoop file system.

``*`` matches any characters within a name, ``?`` a single character, ``[a-c]`` and ``[!a-c]`` a character in or not in
a set, ``{a,b}`` either alternative, and a ``**`` segment any number of folders. A name that starts with a dot is
matched only by a pattern segment that also starts with a dot.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from trackloom.sources.folders import Folder

_RECURSIVE_WILDCARD = "**"
_WILDCARD_PATTERN = re.compile(r"[*?\[{]")
_BRACE_GROUP_PATTERN = re.compile(r"\{([^{}]*,[^{}]*)\}")

# The slash-separated segments of a pattern that have not been matched yet.
_RemainingSegments = tuple[str, ...]


class NoFilesFound(FileNotFoundError):
    """Raised when a glob pattern matches no files."""


@dataclass(frozen=True)
class FileListing:
    """The base ``folder`` before a pattern's first wildcard, and the ``sizes`` of matching files by relative path."""

    folder: Folder
    sizes: dict[str, int]


def list_files(
    spark: SparkSession, pattern: str, include_hidden: bool = False
) -> FileListing:
    """List the files matching ``pattern`` in code-point order. Folders never match, and missing ones count as empty.

    The search is breadth-first and prunes folders that cannot contain a match.

    Args:
        include_hidden: Whether wildcards also match names that start with a dot.
    """
    prefix, slash, _ = _WILDCARD_PATTERN.split(pattern, maxsplit=1)[0].rpartition("/")
    root = Folder(spark, prefix + slash or ".")
    sizes = {}
    globs = _expand_braces(pattern.removeprefix(prefix + slash))
    frontier = (
        {"": {tuple(filter(None, glob.split("/"))) for glob in globs}}
        if root.is_folder()
        else {}
    )
    while frontier := {
        path: suffixes for path, suffixes in frontier.items() if any(suffixes)
    }:
        next_frontier: dict[str, set[_RemainingSegments]] = {}
        for entry in root.entries_of(list(frontier)):
            parent, _, name = entry.path.rpartition("/")
            suffixes = {
                tail
                for suffix in frontier[parent]
                for tail in _match_segment(name, suffix, include_hidden)
            }
            if suffixes and entry.is_folder():
                next_frontier[entry.path] = suffixes
            elif () in suffixes:
                sizes[entry.path] = entry.size()
        frontier = next_frontier
    return FileListing(root, dict(sorted(sizes.items())))


def _expand_braces(pattern: str) -> list[str]:
    """Expand brace groups into one pattern per combination of alternatives."""
    if not (match := _BRACE_GROUP_PATTERN.search(pattern)):
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        expanded
        for option in match[1].split(",")
        for expanded in _expand_braces(prefix + option + suffix)
    ]


def _match_segment(
    name: str, segments: _RemainingSegments, include_hidden: bool
) -> Iterator[_RemainingSegments]:
    """Match ``name`` against the next pattern segment and yield each possible remainder of the pattern."""
    if not segments:
        return
    if segments[0] == _RECURSIVE_WILDCARD:
        yield from _match_segment(name, segments[1:] or ("*",), include_hidden)
    if (
        include_hidden or segments[0].startswith(".") or not name.startswith(".")
    ) and fnmatchcase(name, segments[0]):
        yield segments if segments[0] == _RECURSIVE_WILDCARD else segments[1:]
