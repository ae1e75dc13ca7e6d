"""Detect the licence of every file in a directory tree using only DataFrame functions.

Passages are matched against licence templates by the cosine similarity of their sparse TF-IDF
vectors. A file without its own notice inherits from the nearest ancestor directory that contains
a licence file.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from feedhouse.llm.frames import broadcast_if_small
from feedhouse.llm.licence_templates import RIGHTS_RESERVED, build_standard_templates
from feedhouse.operators.partitioning import attach, look_up, repartition_small_scan
from feedhouse.operators.ranking import first_rows
from feedhouse.storage.scratch import materialize

MIN_COSINE = 0.8
MAX_PREFILTER_TERMS = 100_000
UNRECOGNISED = "NOASSERTION"
WHOLE_FILE = 0

TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
LICENCE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([._-].*)?$"
SOURCE_FILE_PATTERN = (
    r"(?i)\.(c|cc|cpp|cs|css|dart|go|gradle|h|hpp|java|js|json|jsx|kt|lua|m|php|pl|pm|ps1|py|pyc"
    r"|pyi|r|rb|rs|scala|sh|sql|svg|swift|toml|ts|tsx|vue|xml|ya?ml)$"
)
# Two licences may differ by a single word or number, which barely affects cosine similarity. A
# passage must therefore contain the template's names and numbers and match its conditions exactly.
LICENCE_NAME_PATTERN = (
    r"\b(?:agpl|all rights|apache|attribution|bsd|cc|documentation license|general public|gfdl|gpl"
    r"|isc|lgpl|mit|mozilla|mpl)\b"
)
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
CONDITION_PATTERN = (
    r"\b(?:advertising|affero|endorse|lesser|library general|nc|nd|sa|no ?deriv\w*|non ?commercial"
    r"|share ?alike)\b"
)
# Licences whose text is contained in another licence, so they match whenever that one does.
SUBSUMED_BY = {"BSD-2-Clause": "BSD-3-Clause"}
# Paragraph separator: a line with no letters or digits, e.g. only comment markers.
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
# A sentence terminator (excluding "v. 2.0"), or a dash or bar separating the parts of a banner.
SENTENCE_BREAK_PATTERN = (
    r"""(?:\.(?<!\b[vV]\.)|[!?;])["')\]]*+(?=\s|\h)|\h[-|–—•]++\h"""
)
COPYRIGHT_PATTERN = r"(?i)copyright|\(c\)|©"
COMMENT_BLOCK_PATTERN = r"(?m)^(?:[ \t]*+(?:#|//|/?\*|--|;)[^\n]*+\n?)++"


def scan_licences(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the ``licences`` and their ``origin`` for each ``doc_id, path, text`` row.

    ``templates`` has ``licence`` and ``text`` columns and may have several texts per licence. Every
    sentence, line, paragraph and comment block is a candidate header, regardless of position.
    Copyright sentences are also split where a template's opening words appear. For each licence
    name, a passage matches the most similar template that reaches ``min_cosine`` and has the same
    version and conditions; ties are broken by licence. Templates with a ``title`` are full licence
    texts, compared with whole licence files containing that title. Passages within a matched full
    text yield no other licence. A rights-reserved notice is reported only if no licence is granted.

    ``licence`` is the sorted ``licences`` joined with `` AND ``; ``cosine`` is their lowest score.
    ``origin`` is ``header``, ``licence_file``, ``inherited`` or ``none``. All licence files in the
    nearest directory apply, and ``inherited_from`` is the first one's path. An unmatched licence
    file yields ``NOASSERTION``, which is also inherited. Source files never count as licence files.

    Paths are split on ``/``, and files with a null path inherit nothing. Null or empty texts have
    no notice, long texts are not truncated, and duplicate rows get the same result. Extra columns
    are ignored, and empty input produces an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    if templates is None:
        templates = build_standard_templates(files.sparkSession)
    filename = substring_index("path", "/", -1)
    is_licence_file = filename.rlike(LICENCE_FILE_PATTERN) & ~filename.rlike(
        SOURCE_FILE_PATTERN
    )
    files = repartition_small_scan(files.select("doc_id", "path", "text")).withColumns(
        {
            "file": struct("doc_id", xxhash64("path", "text").alias("version")),
            "is_licence_file": coalesce(is_licence_file, lit(False)),
        }
    )
    matches = _aggregate_matches(
        _match_templates(files, _prepare_templates(templates), min_cosine), "file"
    )
    files_with_matches = files.drop("text").join(matches, "file", "left").drop("file")
    return _inherit_licences(materialize(files_with_matches, "own-licences"))


def _tokenize(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _normalize_phrase(terms: Column | str) -> Column:
    """Join terms into a space-padded string and normalize versions such as 2.0 to 2."""
    padded = concat(lit(" "), array_join(terms, " "), lit(" "))
    return replace(padded, lit(".0 "), lit(" "))


def _extract_markers(phrase: str) -> Column:
    patterns = {
        "names": LICENCE_NAME_PATTERN,
        "numbers": NUMBER_PATTERN,
        "conditions": CONDITION_PATTERN,
    }
    markers = {
        kind: regexp_extract_all(phrase, lit(pattern), 0)
        for kind, pattern in patterns.items()
    }
    return struct(
        *[sort_array(array_distinct(markers[kind])).alias(kind) for kind in patterns]
    )


def _prepare_templates(templates: DataFrame) -> DataFrame:
    """Tokenize and deduplicate templates, adding an id, normalized text and required markers."""
    title = (
        _normalize_phrase(_tokenize("title"))
        if "title" in templates.columns
        else lit(None).cast("string")
    )
    tokenized = templates.select(
        "licence", _tokenize("text").alias("terms"), title.alias("title")
    )
    prepared = (
        tokenized.dropna(subset=["licence", "terms"])
        .distinct()
        .withColumns(
            {
                "template": xxhash64(*tokenized.columns),
                "wording": _normalize_phrase("terms"),
            }
        )
        .withColumn("needs", _extract_markers("wording"))
    )
    return materialize(prepared, "templates")


def _match_templates(
    files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the ``file``, ``licence`` and ``cosine`` of every verified template match."""
    n_files = files.count()
    doc_freqs = files.select(explode(array_distinct(_tokenize("text"))).alias("term"))
    doc_freqs = materialize(doc_freqs.groupBy("term").count(), "document-frequencies")
    doc_freqs = doc_freqs.withColumn("files", col("count"))

    def compute_tfidf(df: DataFrame, *keys: str) -> DataFrame:
        terms = df.select(*keys, explode("terms").alias("term"))
        term_counts = terms.groupBy(*keys, "term").agg(count("*").alias("times"))
        idf = log((1 + n_files) / (1 + coalesce("files", lit(0)))) + 1
        weight = ((1 + log("times")) * idf).alias("weight")
        return look_up(term_counts, doc_freqs, "term", "left").select(
            *keys, "term", weight
        )

    l2_norm = sqrt(F.sum(col("weight") ** 2)).alias("length")
    flagged_templates = templates.withColumn("is_full", col("title").isNotNull())
    template_vectors = materialize(
        compute_tfidf(flagged_templates, "template", "is_full"), "template-vectors"
    )
    template_norms = broadcast_if_small(
        template_vectors.groupBy("template").agg(l2_norm)
    )
    template_vectors = template_vectors.join(template_norms, "template").select(
        "template", "is_full", "term", (col("weight") / col("length")).alias("unit")
    )
    template_vectors = materialize(template_vectors, "template-units")

    passage_keys = ["file", "passage"]
    prefilter_terms = _select_prefilter_terms(
        template_vectors.filter(~col("is_full")), min_cosine
    )
    passages = _extract_passages(
        files, prefilter_terms, _notice_start_pattern(templates.filter("title IS NULL"))
    )
    passages = materialize(first_rows(passages, passage_keys, [lit(0)]), "passages")
    # Repartition by passage to avoid skew on terms that appear in most templates.
    passage_vectors = materialize(
        compute_tfidf(passages, *passage_keys).repartition(*passage_keys),
        "passage-vectors",
    )
    passage_norms = passage_vectors.groupBy(passage_keys).agg(l2_norm)
    is_full_values = when(col("passage") == WHOLE_FILE, lit([False, True])).otherwise(
        lit([False])
    )
    dot_products = (
        passage_vectors.withColumn("is_full", explode(is_full_values))
        .join(broadcast_if_small(template_vectors), ["term", "is_full"])
        .groupBy(*passage_keys, "template")
        .agg(F.sum(col("weight") * col("unit")).alias("product"))
    )
    cosine = F.round(col("product") / col("length"), 6)
    candidates = dot_products.join(passage_norms, passage_keys).filter(
        cosine >= min_cosine
    )
    candidates = candidates.select(*passage_keys, "template", cosine.alias("cosine"))
    phrases = passages.select(*passage_keys, _normalize_phrase("terms").alias("phrase"))
    return _verify_candidates(candidates.join(phrases, passage_keys), templates)


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep the best candidates whose markers or title match, except parts of a matched full text."""
    actual, required = col("has"), col("needs")
    markers_match = actual["conditions"] == required["conditions"]
    for kind in ("names", "numbers"):
        markers_match &= size(array_except(required[kind], actual[kind])) == 0
    pairs = attach(candidates, templates.drop("terms", "wording"), ["template"])
    pairs = pairs.withColumn("has", _extract_markers("phrase"))
    verified = pairs.filter(
        coalesce(col("phrase").contains(col("title")), markers_match)
    )
    dedup_keys = ["file", "passage", "title", "needs.names"]
    best_matches = materialize(
        first_rows(verified, dedup_keys, [desc("cosine"), "licence"]), "matches"
    )

    full_text_matches = best_matches.dropna(subset="title").select("file", "template")
    full_texts = attach(
        full_text_matches, templates.select("template", "wording"), ["template"]
    )
    is_contained = col("title").isNull() & col("wording").contains(col("phrase"))
    join_condition = [col("file") == col("whole"), is_contained]
    return best_matches.join(
        full_texts.select(col("file").alias("whole"), "wording"),
        join_condition,
        "left_anti",
    )


def _aggregate_matches(matches: DataFrame, key: str) -> DataFrame:
    """Collect sorted licences per ``key`` with their highest cosine, dropping redundant ones."""
    licences = col("matches.licence")
    grants = array_except(licences, lit([RIGHTS_RESERVED, UNRECOGNISED]))
    redundant = array(
        when(size(grants) > 0, RIGHTS_RESERVED),
        *[
            when(array_contains(licences, superset), subset)
            for subset, superset in SUBSUMED_BY.items()
        ],
    )
    filtered_matches = F.filter(
        "matches", lambda match: array_position(redundant, match["licence"]) == 0
    )
    return (
        matches.groupBy(key, "licence")
        .agg(F.max("cosine").alias("cosine"))
        .groupBy(key)
        .agg(sort_array(collect_list(struct("licence", "cosine"))).alias("matches"))
        .withColumn("matches", filtered_matches)
    )


def _select_prefilter_terms(vectors: DataFrame, min_cosine: float) -> list[str]:
    """Return prefilter terms; a passage needs at least one to reach ``min_cosine`` on any template.

    Cosine similarity is bounded by the norm of the template's unit vector over the shared terms, so
    the lowest-weight terms can be pruned while their cumulative norm stays below the threshold.
    """
    weight_window = Window.partitionBy("template").orderBy("unit", "term")
    cumulative_norm = F.round(sqrt(F.sum(col("unit") ** 2).over(weight_window)), 6)
    prefilter_terms = vectors.withColumn("reach", cumulative_norm).filter(
        col("reach") >= min_cosine
    )
    return _collect_bounded(prefilter_terms.select("term"))


def _collect_bounded(df: DataFrame) -> list:
    rows = df.distinct().take(MAX_PREFILTER_TERMS + 1)
    if len(rows) > MAX_PREFILTER_TERMS:
        raise ValueError(
            f"The templates have over {MAX_PREFILTER_TERMS} distinct terms or openings."
        )
    return [value for (value,) in rows]


def _notice_start_pattern(templates: DataFrame) -> str:
    """Build a lookahead regex that matches just before the first two terms of any template."""
    prefixes = _collect_bounded(templates.select(F.slice("terms", 1, 2)))
    prefix_patterns = sorted(
        r"\W+".join(map(re.escape, terms)) for terms in prefixes if terms
    )
    return rf"(?iU)\b(?=(?:{'|'.join(prefix_patterns)})\b)"


def _extract_passages(
    files: DataFrame, prefilter_terms: list[str], notice_start_pattern: str
) -> DataFrame:
    """Return ``file``, ``passage`` and ``terms`` for each passage containing a prefilter term.

    Passage ``WHOLE_FILE`` is the full text of a licence file and bypasses the prefilter.
    """

    def has_prefilter_term(terms: Column) -> Column:
        return exists(terms, lambda term: term.isin(prefilter_terms))

    # A sentence may span several lines, or end at a line break without a full stop.
    sentences = concat(
        split("text", rf"{SENTENCE_BREAK_PATTERN}|{PARAGRAPH_BREAK_PATTERN}"),
        split("text", rf"{SENTENCE_BREAK_PATTERN}|\n"),
    )
    copyright_sentences = F.filter(
        sentences, lambda sentence: sentence.rlike(COPYRIGHT_PATTERN)
    )
    notices = flatten(
        transform(
            copyright_sentences, lambda sentence: split(sentence, notice_start_pattern)
        )
    )
    texts = concat(
        sentences,
        when(col("text").rlike(COPYRIGHT_PATTERN), notices).otherwise(array()),
        split("text", "\n"),
        split("text", PARAGRAPH_BREAK_PATTERN),
        regexp_extract_all("text", lit(COMMENT_BLOCK_PATTERN), 0),
    )
    passages = F.filter(transform(array_distinct(texts), _tokenize), has_prefilter_term)
    passages = array_prepend(passages, when(col("is_licence_file"), _tokenize("text")))
    candidate_files = files.filter(
        col("is_licence_file") | has_prefilter_term(_tokenize("text"))
    )
    return candidate_files.select(
        "file", posexplode(passages).alias("passage", "terms")
    ).dropna()


def _inherit_licences(files: DataFrame) -> DataFrame:
    """Give files without ``matches`` the licences of the nearest ancestor with a licence file."""
    path_segments = array_remove(
        split(regexp_replace("path", r"[^/]*+\z", ""), "/"), ""
    )
    unrecognised = struct(lit(UNRECOGNISED).alias("licence"), lit(None).alias("cosine"))
    files = files.withColumns(
        {
            "directory": array_join(array_remove(path_segments, "."), "/"),
            "matches": coalesce(
                "matches", when(col("is_licence_file"), array(unrecognised))
            ),
        }
    )

    licence_files = files.filter("is_licence_file").withColumnRenamed(
        "directory", "ancestor"
    )
    directory_licences = (
        _aggregate_matches(
            licence_files.select("ancestor", inline("matches")), "ancestor"
        )
        .join(
            licence_files.groupBy("ancestor").agg(F.min("path").alias("path")),
            "ancestor",
        )
        .select("ancestor", struct("matches", "path").alias("offer"))
    )
    depths = sequence(lit(0), size(split("directory", "/")))
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(depths))
        .withColumn("ancestor", expr("substring_index(directory, '/', depth)"))
    )
    nearest_licences = (
        attach(ancestors, directory_licences, ["ancestor"])
        .groupBy("directory")
        .agg(max_by("offer", "depth").alias("offer"))
    )

    origin = (
        when(col("is_licence_file"), "licence_file")
        .when(col("matches").isNotNull(), "header")
        .when(col("offer").isNotNull(), "inherited")
        .otherwise("none")
    )
    matches = coalesce("matches", "offer.matches")
    return attach(files, nearest_licences, ["directory"], "left").select(
        "doc_id",
        "path",
        array_join(matches["licence"], " AND ").alias("licence"),
        origin.alias("origin"),
        array_min(matches["cosine"]).alias("cosine"),
        when(origin == "inherited", col("offer.path")).alias("inherited_from"),
        coalesce(matches["licence"], array()).alias("licences"),
    )
