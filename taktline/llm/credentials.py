"""Secret scanning based on owner frequency, using only built-in Spark functions.

A value shared by many unrelated owners is assumed to be copied from documentation. A random-looking
value with only one or two owners is probably a live credential. Candidates are hashed on
extraction, so no plaintext secret is shuffled, checkpointed or returned.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    inline_outer,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from taktline.llm.documents import (
    identity,
    to_keyed_rows,
    let,
    redact,
    rewrite_texts,
    text_or_empty,
)
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize

REDACTION_MARKER = "[SECRET]"
EXAMPLE_OWNERS = 5
LIVE_ENTROPY_BITS = 2.5


class Detector(NamedTuple):
    """A regex whose capture ``group`` is the secret.

    The group must end the match. Values shorter than ``least_chars`` are ignored.
    """

    pattern: str
    group: int = 0
    least_chars: int = 1


GENERIC_DETECTORS = {
    "assign": Detector(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_chars=8,
    ),
    "access": Detector(r"AKIA[A-Z0-9]{12,}"),
    "hex": Detector(r"[0-9a-f]{32,}"),
}

# Published formats for service tokens, JWTs, PEM keys (including inside JSON strings),
# passwords in URLs, bearer tokens and common key names in config files.
FORMAT_DETECTORS = {
    "service": Detector(
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    "jwt": Detector(r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    "private_key": Detector(
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]{32,})", 1
    ),
    "url_password": Detector(r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", 1),
    "bearer": Detector(r"Bearer ([A-Za-z0-9+/_.~=-]{20,})", 1),
    "named_key": Detector(
        r"(?=[aAeEpPsS])(?i:(?:access|account|encryption|private|secret|signing)[_-]?key)"
        r"""["']? *+[:=] *+["']?([A-Za-z0-9+/_=-]{16,})""",
        group=1,
    ),
}
DETECTORS = GENERIC_DETECTORS | FORMAT_DETECTORS

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|12345678"
)


def scan_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Return one row per candidate secret in each document, with repository and owner counts.

    ``start`` and ``end`` are the match offsets in code points, end exclusive; the secret itself
    begins at ``value_start``. ``n_repositories`` and ``n_owners`` are distinct counts per
    ``value_hash`` across ``docs``. The ``verdict`` is ``example`` if the value has at least
    ``example_owners`` owners, else ``placeholder`` if it does not look random, else ``live``.

    Repositories with different owners are distinct. All null owners count as one, as do an owner's
    null repositories. Duplicate rows count once, and null or empty texts produce no rows.
    Texts are never truncated, and an empty input produces an empty result.
    """
    candidates = materialize(_find_candidates(docs, repository, owner))
    ownership = candidates.select("value_hash", "owner", "repository").distinct()
    repos_per_owner = ownership.groupBy("value_hash", "owner").count()
    frequencies = repos_per_owner.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )
    verdict = (
        when(col("n_owners") >= example_owners, "example")
        .when(col("looks_random"), "live")
        .otherwise("placeholder")
    )
    enriched = Lookup(frequencies, ["value_hash"]).join(
        candidates.drop("owner", "repository").distinct()
    )
    return enriched.withColumn("verdict", verdict).drop("looks_random")


def redact_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    example_owners: int = EXAMPLE_OWNERS,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Return all rows, replacing each value ``scan_secrets`` classifies as live with ``marker``."""
    live_secrets = scan_secrets(docs, repository, owner, example_owners).where(
        col("verdict") == "live"
    )
    span = struct(col("value_start").alias("start"), "end")
    spans = Lookup(
        live_secrets.groupBy("doc").agg(collect_set(span).alias("spans")), ["doc"]
    )
    return rewrite_texts(
        spans.join(to_keyed_rows(docs), "left"), partial(redact, marker=marker)
    )


def _find_candidates(
    docs: DataFrame, repository: Column | str, owner: Column | str
) -> DataFrame:
    """Find all matches, computing their offsets as a running sum of match and gap lengths."""
    key_cols = ["doc", "repository", "owner"]
    texts = docs.select(identity(), repository, owner, text_or_empty()).toDF(
        *key_cols, "text"
    )
    matches = concat(
        *(_extract_matches(kind, detector) for kind, detector in DETECTORS.items())
    )
    exploded = (
        texts.select(*key_cols, inline_outer(matches))
        .where(isnotnull("kind"))
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy(*key_cols, "kind").orderBy("rank"))
    candidates = exploded.withColumn("end", end).where("is_long_enough")
    return candidates.select(
        *key_cols,
        "kind",
        (col("end") - col("match_chars")).alias("start"),
        (col("end") - col("value_chars")).alias("value_start"),
        "end",
        "value_hash",
        "looks_random",
    )


def _extract_matches(kind: str, detector: Detector) -> Column:
    pattern = lit(detector.pattern)

    def build_match_struct(candidate: Column, rank: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            rank.alias("rank"),
            (length(candidate.gap) + length(candidate.match)).alias("advance"),
            length(candidate.match).alias("match_chars"),
            length(candidate.value).alias("value_chars"),
            (length(candidate.value) >= detector.least_chars).alias("is_long_enough"),
            sha2(candidate.value, 256).alias("value_hash"),
            _looks_random(candidate.value).alias("looks_random"),
        )

    def build_match_array(values: Column) -> Column:
        # Avoid rescanning texts with no match, which is the common case.
        text = when(size(values) > 0, col("text")).otherwise("")
        gaps = F.slice(split(text, pattern), 1, size(values))
        zipped = arrays_zip(gaps, regexp_extract_all(text, pattern, 0), values)
        candidates = zipped.cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return transform(candidates, build_match_struct)

    return let(regexp_extract_all("text", pattern, detector.group), build_match_array)


def _looks_random(value: Column) -> Column:
    """Check whether a value has high Shannon entropy per character and no placeholder keyword."""

    def add_entropy(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(value, char)) / length(value)
        return acc - let(probability, lambda p: p * log2(p))

    entropy = aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy)
    return (entropy >= LIVE_ENTROPY_BITS) & ~value.rlike(_PLACEHOLDER_PATTERN)
