"""Allow or block URLs using a broadcast trie of reversed host labels and path segments.

Lookup cost is linear in the URL's labels and segments and independent of the number of rules.
The pages are not shuffled.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.frames import broadcast_object, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Limit the size of the trie because it is broadcast.
MAX_RULE_CHARACTERS = 2**24

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/en/``."""
        return self.host + self.path


@dataclass(slots=True)
class _Node:
    """Trie node with ``children`` keyed by host label or slash-prefixed path segment.

    Labels cannot contain a slash, so the two never collide. The last segment of a rule's path is
    matched as a prefix and is the rule's key in ``rules``.
    """

    children: dict[str, "_Node"] = field(default_factory=dict)
    rules: dict[str, UrlRule] = field(default_factory=dict)
    longest_start: int = -1


class UrlTrie:
    """Rules indexed by host and path. The longest match applies, and block rules win ties."""

    def __init__(self, rules: Iterable[UrlRule]):
        self._root = _Node()
        total_chars = 0
        for rule in rules:
            total_chars += len(rule.name)
            if total_chars > MAX_RULE_CHARACTERS:
                raise ValueError("too many rules to broadcast")
            if (
                rule.verdict not in (ALLOW, BLOCK)
                or rule.path[:1] not in "/"
                or "/" in rule.host
            ):
                raise ValueError(f"not a rule: {rule}")
            self._add(rule._replace(host=rule.host.translate(LOWER_CASE)))

    def match(self, host: str, path: str) -> UrlRule | None:
        """Return the highest-precedence rule matching a lowercase host and a path, or None."""
        return max(self._fitting(host, path), key=_precedence, default=None)

    def _add(self, rule: UrlRule) -> None:
        *segments, prefix = rule.path.split("/")
        node = self._root
        for key in [
            *reversed(rule.host.split(".")),
            *(f"/{segment}" for segment in segments),
        ]:
            node = node.children.setdefault(key, _Node())
        node.rules[prefix] = max(rule, node.rules.get(prefix, rule), key=_precedence)
        node.longest_start = max(node.longest_start, len(prefix))

    def _fitting(self, host: str, path: str) -> Iterator[UrlRule]:
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            node = host_node = host_node.children.get(label)
            if host_node is None:
                return
            for segment in segments:
                for length in range(min(node.longest_start, len(segment)) + 1):
                    if rule := node.rules.get(segment[:length]):
                        yield rule
                node = node.children.get(f"/{segment}")
                if node is None:
                    break


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], *, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and the ``verdict``.

    The host is the substring between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    ASCII letters lowercased. A null URL, or one without ``://``, has an empty host and path. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Rows are evaluated independently,
    without truncation or deduplication. Existing columns with the same names are replaced, and
    empty input produces empty output.
    """
    trie = broadcast_object(pages.sparkSession, UrlTrie(rules))

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def match_rules_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(map(trie.value.match, hosts.to_pylist(), paths.to_pylist()))
        names = pa.array([rule and rule.name for rule in matches], pa.string())
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        fields = {"host": hosts, "path": paths, "rule": names, "verdict": verdicts}
        return pa.record_batch(fields).to_struct_array()

    host, path = (
        F.regexp_extract(F.ifnull("url", F.lit("")), HOST_AND_PATH, n) for n in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return with_struct_fields(pages, match_rules_udf(host, path))


def _precedence(rule: UrlRule) -> tuple[int, bool, int]:
    return len(rule.name), rule.verdict == BLOCK, len(rule.host)
