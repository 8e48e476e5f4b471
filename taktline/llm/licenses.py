"""Detect the licence of each file across repositories, using only built-in Spark functions.

Headers and licence files are matched to templates by the cosine similarity of sparse TF-IDF
vectors, joined on term. A file without its own notice inherits from the nearest ancestor directory
that contains a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from taktline.functions.columns import alias_columns
from taktline.llm.documents import identity, let, text_or_empty
from taktline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    SPDX_TAG_PREFIX,
    built_in_templates,
    get_template_keywords,
)
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize

MIN_COSINE = 0.5

# Licences often mention other licences, so body paragraphs of a licence file need a higher threshold.
MIN_INNER_COSINE = 0.8

CUES_PER_TEMPLATE = 3
UNRECOGNISED = "NOASSERTION"

_PRECEDENCE = ["tag", "unknown tag", "grant", "claim", "reservation", "licence file"]
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[sc]e|copying|unlicense)(-[\w.-]+|\.lesser|\.md|\.rst|\.txt)?$"
)
_CUE_PATTERN = (
    r"(?=[cClLpPrR])(?i:licen[sc]|copyright|permission|redistribut"
    r"|rights\W+reserved|public\W+domain|released\W+under)"
)
_SPDX_TAG_PATTERN = r"(?i)SPDX-License-Identifier:([\w.+() \t-]*)"
_CLAIM_PATTERN = (
    r"(?i)licen[sc]ed\s+under\s+(?:the\b\s*)?+\w|released\s+under\b[^.]{1,80}licen[sc]e"
)
_NEGATION_PATTERN = (
    r"(?i)(?:\b(?:not|never|no\s+longer)|n't)\s+(?:\w+\s+)?"
    r"(?:licen[sc]ed|released|distributed|available|covered)\s+(?:under|by)\b"
    r"(?:[^.;]|\.(?=\d)){0,200}"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_LEADING_LINES_PATTERN = r"\A(?:[^\p{L}\p{N}]*+[^\n]*+){4}"
_WORD_START_PATTERN = r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])"
# Skip numbers with three or more digits: years and addresses do not help identify a licence.
_TERM_PATTERN = r"\p{L}+|(?<![0-9])[0-9]{1,2}(?:\.[0-9])?(?![0-9])"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the ``doc_id``, ``repository``, ``path`` and detected ``license`` for each row.

    ``basis`` is ``header``, ``license_file`` or ``inherited``, ``stated_in`` is the path of the
    matching file, and ``cosine`` is its similarity. These and ``license`` are null if no licence
    applies. A file gets ``NOASSERTION`` and does not inherit if it names a licence that matches no
    template or negates a licence statement. An unmatched licence file also gets ``NOASSERTION``
    and still overrides licences in ancestor directories. With multiple notices, SPDX tags take
    precedence, then licence grants, then a bare "all rights reserved". Ties are broken by highest
    similarity, then by licence name in ascending order.

    ``templates`` has the columns ``license``, ``text`` and optionally ``marks``, the keywords that
    must all appear in a matching notice. Null and empty texts have no notice, and long texts are
    scanned in full. Null repositories are treated as one repository, and a null path is placed at
    the root. Duplicate rows each get a result, and empty input produces no rows.
    """
    cue_pattern = _CUE_PATTERN if templates is None else _build_cue_pattern(templates)
    if templates is None:
        rows = (
            struct(*map(lit, (*pair, get_template_keywords(*pair))))
            for pair in built_in_templates()
        )
        templates = files.sparkSession.range(1).select(inline(array(*rows)))
        templates = templates.toDF("license", "text", "marks")
    path = coalesce(col("path").cast("string"), lit(""))
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    directories = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    prepared_files = files.select(
        struct(identity(), "repository", "path").alias("file"),
        _folder(col("repository"), directories).alias("folder"),
        path.rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        text_or_empty(),
    )
    license_lookup = Lookup(
        _detect_file_licenses(prepared_files, templates, cue_pattern, min_cosine),
        ["file"],
    )
    file_metadata = materialize(prepared_files.drop("text"))
    file_licenses = license_lookup.join(file_metadata, "left")
    resolved = Lookup(
        _resolve_inherited_licenses(file_metadata, file_licenses), ["folder"]
    ).join(file_licenses, "left")

    basis = when(col("is_license_file"), "license_file").otherwise("header")
    basis = when(isnotnull("own"), basis).when(isnotnull("inherited"), "inherited")
    match = coalesce("own", "inherited")
    return resolved.select(
        "file.doc.doc_id",
        "file.repository",
        "file.path",
        match.license.alias("license"),
        basis.alias("basis"),
        match.stated_in.alias("stated_in"),
        F.round(1 - match.distance, 6).alias("cosine"),
    )


def compute_template_similarity(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the highest ``cosine`` for each ``notice`` hash and ``license`` that share a term.

    Terms are unigrams and bigrams. IDF is computed over the templates only, so a file's result does
    not depend on the rest of the corpus. Out-of-vocabulary terms have an IDF of one. A template
    only matches notices that contain all of its required keywords (``marks``).
    """
    keywords = col("marks") if "marks" in templates.columns else lit(None)
    keywords = array_intersect(
        _extract_words(coalesce(keywords, lit(""))), _extract_words(text_or_empty())
    )
    templates = templates.select(
        "license", text_or_empty(), keywords.alias("marks")
    ).distinct()
    template_terms = materialize(
        _compute_term_frequencies(templates.withColumn("template", md5("text")))
    )
    idf = 1 + log(templates.count() / count("*"))
    idf_lookup = Lookup(template_terms.groupBy("term").agg(idf.alias("idf")), ["term"])
    weight = (col("tf") * coalesce("idf", lit(1.0))).alias("weight")

    template_weights = idf_lookup.join(template_terms).select(
        "license", "template", "term", "marks", weight
    )
    template_norms = template_weights.groupBy("license", "template").agg(
        _l2_norm("weight").alias("norm")
    )
    posting = struct(
        "license",
        "template",
        *alias_columns(share=col("weight") / col("norm"), needed=size("marks")),
        array_contains("marks", col("term")).alias("is_mark"),
    )
    inverted_index = template_weights.join(
        template_norms, ["license", "template"]
    ).groupBy("term")
    inverted_index = Lookup(
        inverted_index.agg(collect_list(posting).alias("postings")), ["term"]
    )

    # All aggregations below group by notice, so shuffle the texts before exploding them into terms.
    texts = notices.select("text").distinct().withColumn("notice", md5("text"))
    notice_terms = idf_lookup.join(
        _compute_term_frequencies(texts.repartition("notice")), "left"
    )
    notice_terms = notice_terms.select("notice", "term", weight)
    term_matches = inverted_index.join(notice_terms).select(
        "notice", "weight", inline("postings")
    )
    dot_products = term_matches.groupBy("notice", "license", "template")
    has_all_keywords = (count_if("is_mark") == F.max("needed")).alias("is_marked")
    dot_products = dot_products.agg(
        F.sum(expr("weight * share")).alias("dot"), has_all_keywords
    ).where("is_marked")
    best_scores = dot_products.groupBy("notice", "license").agg(
        F.max("dot").alias("dot")
    )
    notice_norms = (
        notice_terms.groupBy("notice")
        .agg(_l2_norm("weight").alias("norm"))
        .hint("merge")
    )
    cosine = F.round(col("dot") / col("norm"), 6).alias("cosine")
    return best_scores.join(notice_norms, "notice").select("notice", "license", cosine)


def _l2_norm(weight_col: str) -> Column:
    return sqrt(F.sum(col(weight_col) ** 2))


def _extract_words(text: Column) -> Column:
    normalised_spelling = replace(lower(text), lit("licenc"), lit("licens"))
    normalised_versions = regexp_replace(
        normalised_spelling, r"(?<=[0-9])\.0(?![0-9])", ""
    )
    return regexp_extract_all(normalised_versions, lit(_TERM_PATTERN), 0)


def _build_cue_pattern(templates: DataFrame) -> str:
    """Build a regex matching the default licence cue words and each template's longest words."""
    words = array_distinct(
        regexp_extract_all(lower(text_or_empty()), lit(r"\p{L}+"), 0)
    )
    by_length = transform(words, lambda word: struct(-length(word), word.alias("word")))
    longest = explode(F.slice(sort_array(by_length), 1, CUES_PER_TEMPLATE)["word"])
    cues = sorted(row[0] for row in templates.select(longest).distinct().collect())
    return "(?:{})".format("|".join([_CUE_PATTERN, *(f"(?iu:{cue})" for cue in cues)]))


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term``, with its sublinear term frequency ``tf``."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(get(words, i - 1), lit(" "), word)
        )
        return concat(words, array_compact(bigrams))

    terms = let(_extract_words(col("text")), add_bigrams)
    exploded = texts.withColumn("term", explode(terms)).drop("text")
    return exploded.groupBy(exploded.columns).agg((1 + log(count("*"))).alias("tf"))


def _extract_headers(text: Column, cue_pattern: str, context_words: int) -> Column:
    """Extract paragraphs containing a cue, trimmed to ``context_words`` words around each cue."""

    def trim_to_context(segments: Column) -> Column:
        def trim_segment(words: Column, i: Column) -> Column:
            head_size = when(i > 0, context_words).otherwise(0)
            tail_size = when(i < size(segments) - 1, context_words).otherwise(0)
            head = F.slice(words, 1, head_size)
            tail = F.slice(words, -context_words, tail_size)
            trimmed = concat(head, array(lit("\n\n")), tail)
            return concat_ws(
                "", when(size(words) > head_size + tail_size, trimmed).otherwise(words)
            )

        tokenised = transform(
            segments, lambda segment: split(segment, _WORD_START_PATTERN)
        )
        return concat_ws("", transform(tokenised, trim_segment))

    context = let(split(concat(lit(" "), text), f"(?={cue_pattern})"), trim_to_context)
    if cue_pattern == _CUE_PATTERN:
        return _filter_by_cue(split(context, _PARAGRAPH_BREAK_PATTERN), cue_pattern)
    # Unlike the built-in templates, custom templates may span multiple paragraphs.
    candidates = let(
        context,
        lambda excerpt: array_append(split(excerpt, _PARAGRAPH_BREAK_PATTERN), excerpt),
    )
    return _filter_by_cue(candidates, cue_pattern)


def _extract_cue_context(header: Column, cue_pattern: str) -> Column:
    """Extract runs of consecutive header lines that contain a cue or are adjacent to one."""

    def keep_context_lines(lines: Column) -> Column:
        def keep_if_near_cue(line: Column, i: Column) -> Column:
            context = concat_ws(" ", get(lines, i - 1), line, get(lines, i + 1))
            return when(context.rlike(cue_pattern), line)

        return array_join(transform(lines, keep_if_near_cue), "\n", "")

    return _filter_by_cue(
        split(let(split(header, "\n"), keep_context_lines), _PARAGRAPH_BREAK_PATTERN),
        cue_pattern,
    )


def _filter_by_cue(texts: Column, cue_pattern: str) -> Column:
    return array_distinct(F.filter(texts, lambda text: text.rlike(cue_pattern)))


def _extract_spdx_tags(text: Column) -> Column:
    """Extract one normalised SPDX tag per OR alternative. Expressions with AND are not split."""

    def split_alternatives(expression: Column) -> Column:
        normalised = regexp_replace(expression, r"(?i)-only|-or-later|\sWITH\s+\S+", "")
        alternatives = when(normalised.rlike(r"(?i)\sAND\s"), array(normalised))
        alternatives = alternatives.otherwise(split(normalised, r"(?i)\sOR\s"))
        return transform(
            alternatives, lambda alternative: concat(lit(SPDX_TAG_PREFIX), alternative)
        )

    return flatten(
        transform(
            regexp_extract_all(text, lit(_SPDX_TAG_PATTERN), 1), split_alternatives
        )
    )


def _extract_notices(
    text: Column,
    is_license_file: Column,
    cue_pattern: str,
    context_words: int,
    has_spdx_templates: bool,
) -> Column:
    """Extract candidate licence notices from anywhere in a text, each labelled with its ``kind``.

    Candidates are lines containing a cue, indexed ``header`` paragraphs (a notice may wrap over
    several lines) and their ``core`` cue contexts (surrounding text can dilute a short notice's
    score). For a licence file, these come only from the leading lines; its full text and its
    paragraphs are also candidates. Negated statements, and SPDX tags if ``has_spdx_templates`` is
    true, are removed from the text and returned as separate notices.
    """

    def build_notices(
        texts: Column, kind: str, header_idx: Column | int = -1
    ) -> Column:
        metadata = alias_columns(header=lit(header_idx), kind=lit(kind))
        return transform(
            texts, lambda snippet: struct(snippet.alias("text"), *metadata)
        )

    def build_header_notices(header: Column, i: Column) -> Column:
        contexts = array_remove(_extract_cue_context(header, cue_pattern), header)
        return concat(
            build_notices(array(header), "header", i),
            build_notices(contexts, "core", i),
        )

    def extract_from_section(section: Column) -> Column:
        header_notices = flatten(
            transform(
                _extract_headers(section, cue_pattern, context_words),
                build_header_notices,
            )
        )
        return concat(
            build_notices(_filter_by_cue(split(section, "\n"), cue_pattern), "line"),
            header_notices,
        )

    def extract_from_content(content: Column) -> Column:
        leading_lines = regexp_extract(content, _LEADING_LINES_PATTERN, 0)
        title_notices = build_notices(
            array_append(split(leading_lines, _PARAGRAPH_BREAK_PATTERN), content),
            "line",
        )
        body_notices = build_notices(
            _extract_headers(content, cue_pattern, context_words), "inner"
        )
        license_file_notices = when(
            is_license_file, concat(title_notices, body_notices)
        ).otherwise(array())
        return concat(
            let(
                when(is_license_file, leading_lines).otherwise(content),
                extract_from_section,
            ),
            license_file_notices,
        )

    content = regexp_replace(
        text,
        (
            f"{_NEGATION_PATTERN}|{_SPDX_TAG_PATTERN}"
            if has_spdx_templates
            else _NEGATION_PATTERN
        ),
        "\n\n",
    )
    notice_arrays = [
        let(content, extract_from_content),
        build_notices(regexp_extract_all(text, lit(_NEGATION_PATTERN), 0), "denial"),
    ]
    if has_spdx_templates:
        notice_arrays.append(build_notices(_extract_spdx_tags(text), "tag"))
    return when(is_license_file | text.rlike(cue_pattern), concat(*notice_arrays))


def _detect_file_licenses(
    files: DataFrame, templates: DataFrame, cue_pattern: str, min_cosine: float
) -> DataFrame:
    """Return the best match for each ``file`` with a notice as ``own``, a struct sorting best first."""
    text, kind = col("text"), col("kind")
    template_aggs = F.max(size(split(text, _WORD_START_PATTERN))), bool_or(
        text.rlike(_SPDX_TAG_PATTERN)
    )
    context_words, has_spdx_templates = (
        templates.select(text_or_empty()).agg(*template_aggs).first()
    )
    candidates = _extract_notices(
        text,
        col("is_license_file"),
        cue_pattern,
        context_words or 1,
        has_spdx_templates,
    )
    notices = materialize(
        files.select("file", "is_license_file", inline_outer(candidates)).where(
            isnotnull(text)
        )
    )

    def build_match(rank: Column, cosine: Column, license_id: Column) -> Column:
        rank = array_position(lit(_PRECEDENCE), rank)
        return struct(
            rank.alias("rank"),
            (1 - cosine).alias("distance"),
            license_id.alias("license"),
        )

    matches = compute_template_similarity(notices, templates).where(
        col("cosine") >= min_cosine
    )
    rank = when(col("license") == ALL_RIGHTS_RESERVED, "reservation").otherwise("grant")
    match = build_match(rank, col("cosine"), col("license"))
    best_matches = Lookup(
        matches.groupBy("notice").agg(F.min(match).alias("match")), ["notice"]
    )
    scored = best_matches.join(notices.withColumn("notice", md5(text)), "left")

    def build_unknown_match(rank: str) -> Column:
        return build_match(lit(rank), lit(0.0), lit(UNRECOGNISED))

    match = col("match")
    cosine = 1 - col("match.distance")
    is_claim = (kind == "line") & text.rlike(_CLAIM_PATTERN)
    notice_match = (
        when(
            (kind == "tag") & (cosine == 1),
            build_match(lit("tag"), cosine, match.license),
        )
        .when(kind == "tag", build_unknown_match("unknown tag"))
        .when(
            (kind == "denial") & text.rlike("(?i)licen[sc]"),
            build_unknown_match("claim"),
        )
        .when(
            (kind == "denial") | ((kind == "inner") & (cosine < MIN_INNER_COSINE)), None
        )
        .when(
            is_claim & coalesce(match.license == ALL_RIGHTS_RESERVED, lit(True)),
            build_unknown_match("claim"),
        )
        .otherwise(
            coalesce(
                match, when(col("is_license_file"), build_unknown_match("licence file"))
            )
        )
    )
    scored = scored.withColumn(
        "own", notice_match.withField("stated_in", col("file.path"))
    )
    # Prefer a full header to its cue contexts, because one licence's text can contain another's.
    best_header_match = min_by("own", struct("own.rank", kind == "core", "own")).alias(
        "own"
    )
    header_matches = (
        scored.where(isnotnull("own")).groupBy("file", "header").agg(best_header_match)
    )
    return header_matches.groupBy("file").agg(F.min("own").alias("own"))


def _folder(repository: Column, directories: Column) -> Column:
    return struct(repository.alias("repository"), directories.alias("directories"))


def _resolve_inherited_licenses(
    file_metadata: DataFrame, file_licenses: DataFrame
) -> DataFrame:
    """Return the match each ``folder`` has ``inherited`` from the nearest licence file at or above it."""
    folder_licenses = file_licenses.where("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    folder_licenses = Lookup(
        folder_licenses.agg(F.min("own").alias("own")), ["ancestor"]
    )
    depth = explode(sequence(lit(0), size("folder.directories")))
    ancestor = _folder(
        col("folder.repository"), F.slice("folder.directories", 1, col("depth"))
    )
    folders = file_metadata.select("folder").distinct().withColumn("depth", depth)
    ancestor_licenses = folder_licenses.join(folders.withColumn("ancestor", ancestor))
    return ancestor_licenses.groupBy("folder").agg(
        max_by("own", "depth").alias("inherited")
    )
