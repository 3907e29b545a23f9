"""URL filtering with allow and block rules, using an inverted index on each rule's rarest token.

A token is a run of ASCII letters and digits. A rule can only match a URL that contains every
complete token in the rule's literal text, so it is indexed by just one: the token found in the
fewest input URLs. Each URL's tokens are used to look up a few candidate rules, and only their
regexes are evaluated. Pages are not shuffled, so host skew has no effect.
"""

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    split,
    translate,
)

from barflow.llm.ragged import as_structs
from barflow.llm.text import BATCH_BYTES, apply_text_kernel
from barflow.operators.groups import broadcast_if_small

_SEPARATORS = "[^a-z0-9]+"

# Present in every URL; used to index rules that have no tokens of their own.
_WILDCARD_TOKEN = ""


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs whose concatenated host, path and query match ``regex``."""

    name: str
    verdict: str
    kind: str
    regex: str
    tokens: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}")

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> "Rule":
        """Build a rule for a host and its subdomains, with a case-sensitive ``path`` prefix."""
        host = _ascii_lower(host)
        regex = rf"^([^/?]*\.)?{_escape_regex(host)}{_escape_regex(path) or '([/?]|$)'}"
        return cls(
            host + path,
            verdict,
            "site",
            regex,
            _extract_delimited_tokens(f".{host}/{path}"),
        )

    @classmethod
    def pattern(cls, verdict: str, pattern: str) -> "Rule":
        """Build a case-insensitive rule that matches at any position.

        ``*`` matches any text, and ``^`` matches a separator or either end of the address.
        """
        wildcards = {"*": ".*", "^": "([^a-z0-9]|^|$)"}
        regex = "(?is)" + "".join(
            wildcards.get(char) or _escape_regex(char) for char in pattern
        )
        return cls(
            pattern, verdict, "pattern", regex, _extract_delimited_tokens(pattern)
        )


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def _escape_regex(text: str) -> str:
    return "".join(f"\\{char}" if char in string.punctuation else char for char in text)


def _extract_delimited_tokens(pattern: str) -> tuple[str, ...]:
    """Return tokens delimited on both sides, since others could be part of a longer URL token."""
    return tuple(
        re.findall("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", _ascii_lower(pattern))
    )


# Starter rules covering gambling, drugs, adult content, advertising, spam and non-content pages.
COMMON_PATTERNS = (
    *(
        Rule.pattern("block", f"^{word}^")
        for word in ("casino", "bets", "betting", "poker")
    ),
    *(Rule.pattern("block", f"^{word}^") for word in ("pills", "adult", "porn", "xxx")),
    *(
        Rule.pattern("block", f"^{word}^")
        for word in ("ads", "adserver", "spam", "warez")
    ),
    *(
        Rule.pattern("block", page)
        for page in ("/login^", "/checkout^", "?*sessionid=", ".exe^")
    ),
    Rule.pattern("allow", "^adult^education^"),
)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = "allow",
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matched ``rule``, ``rule_kind`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Site rules
    take precedence over patterns, then longer rules over shorter, then block over allow. If no rule
    matches, the rule is null and the verdict is ``default``. Rows are classified independently, so
    duplicates are preserved.
    """
    sorted_rules = sorted(rules, key=_precedence)
    host, path, query = (
        coalesce(
            regexp_extract(url_col, "://([^/?#]*)([^?#]*)([^#]*)", group_idx), lit("")
        )
        for group_idx in (1, 2, 3)
    )
    host = _ascii_lower_column(host)
    address = concat(host, path, query)
    outcomes = as_structs(
        rule=pa.array([*(rule.name for rule in sorted_rules), None], pa.string()),
        rule_kind=pa.array([*(rule.kind for rule in sorted_rules), None], pa.string()),
        verdict=pa.array([*(rule.verdict for rule in sorted_rules), default]),
    )
    index = index_rules(sorted_rules, pages.select(address.alias("address")))
    matcher = partial(
        _match_rules, index, [rule.regex for rule in sorted_rules], outcomes
    )
    outcome_schema = "struct<rule: string, rule_kind: string, verdict: string>"
    outcome = apply_text_kernel(matcher, address, outcome_schema, BATCH_BYTES)
    outcome_cols = {field.name: outcome[field.name] for field in outcomes.type}
    return pages.withColumns({"host": host, "path": path} | outcome_cols)


def index_rules(rules: list[Rule], addresses: DataFrame) -> dict[str, list[int]]:
    """Group rule indices by rarest token, collecting only the rule tokens' counts to the driver."""
    rule_tokens = pa.array(
        sorted({_WILDCARD_TOKEN}.union(*(rule.tokens for rule in rules)))
    )
    rule_tokens = addresses.sparkSession.createDataFrame(
        pa.table({"token": rule_tokens})
    )
    tokens = array_distinct(split(_ascii_lower_column(col("address")), _SEPARATORS))
    counts = dict(
        addresses.select(explode(tokens).alias("token"))
        .join(broadcast_if_small(rule_tokens), "token", "left_semi")
        .groupBy("token")
        .count()
        .collect()
    )
    index = {}
    for rule_idx, rule in enumerate(rules):
        rarest = min(
            rule.tokens, key=lambda token: counts.get(token, 0), default=_WILDCARD_TOKEN
        )
        index.setdefault(rarest, []).append(rule_idx)
    return index


def _precedence(rule: Rule) -> tuple:
    return rule.kind != "site", -len(rule.name), rule.verdict != "block", rule.name


def _ascii_lower_column(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rules(
    index: dict[str, list[int]],
    regexes: list[str],
    outcomes: pa.Array,
    addresses: pa.Array,
) -> pa.StructArray:
    # Append a separator so that every address produces the empty wildcard token.
    terminated = pc.binary_join_element_wise(pc.ascii_lower(addresses), "", "/")
    tokens = pc.split_pattern_regex(terminated, _SEPARATORS)
    encoded = tokens.values.dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy())
    parent_rows = pc.list_parent_indices(tokens).to_numpy()[order]
    bounds = np.searchsorted(
        encoded.indices.to_numpy()[order], range(len(encoded.dictionary) + 1)
    )

    best_rule_idx = np.full(len(addresses), len(regexes))
    for token, (start, end) in zip(encoded.dictionary.to_pylist(), pairwise(bounds)):
        for rule_idx in index.get(token, ()):
            rows = parent_rows[start:end][
                best_rule_idx[parent_rows[start:end]] > rule_idx
            ]
            matches = pc.match_substring_regex(addresses.take(rows), regexes[rule_idx])
            best_rule_idx[rows[matches.to_numpy(zero_copy_only=False)]] = rule_idx
    return outcomes.take(best_rule_idx)
