"""Information-theoretic PII sanitization, using only built-in DataFrame functions.

Email addresses, IP addresses, card numbers and phone numbers are the protected entities. Masking them is not enough if
another term discloses them, such as a name that occurs almost only next to one address. Following Sánchez and Batet,
"C-sanitized" (2016), a term t discloses an entity c when

    PMI(c; t) = log p(c, t) / (p(c) p(t))   >=   IC(c) / alpha = -log p(c) / alpha,

with probabilities estimated over all documents. Such a term is generalized or redacted wherever it occurs, including
in documents that do not mention the entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.frames import attach, evaluate_once, deduplicate_by_id
from cardlake.llm.secret_scan import SecretRule
from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables

# Entity kind -> (prefilter that every match contains, full pattern). Possessive quantifiers and lookbehinds keep
# matching linear and avoid stack overflows; they do not change the matches.
ENTITY_PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
TERM_KIND = "term"
REDACTED_PLACEHOLDER = "[REDACTED]"
SECRET_PLACEHOLDER = "[SECRET]"
_TERM_CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
_SPAN_COLUMNS = ("doc_id", "kind", "start", "end", "first_byte", "end_byte")


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds that decide whether a term discloses an entity.

    ``alpha`` is at least 1, and larger values redact more. A term co-occurs with an entity if it lies within ``reach``
    characters of it. They must co-occur in at least ``min_contexts`` distinct contexts, since duplicates of a single
    sentence are no evidence of how a term is used.
    """

    alpha: float = 1.05
    reach: int = 100
    min_contexts: int = 3


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"{_TERM_CHARACTER_PATTERN}+"), 0)
    )


def _extract_matches(pattern: Column) -> Column:
    """Return each match in ``text`` as ``value``, with the unmatched text ``before`` and ``after`` it."""
    values = F.regexp_extract_all("text", pattern, 0).alias("value")
    return evaluate_once(
        F.split("text", pattern),
        lambda gaps: F.arrays_zip(
            values, gaps.alias("before"), F.slice(gaps, 2, F.size(gaps)).alias("after")
        ),
    ).cast("array<struct<value: string, before: string, after: string>>")


def _explode_matches_with_offsets(
    matches_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Explode ``matches`` into rows and compute code point and byte offsets from running sums of lengths."""
    other_columns = [column for column in matches_df.columns if column != "matches"]
    exploded_df = matches_df.select(
        *other_columns, F.posexplode("matches").alias("number", "match")
    )
    lengths_df = (
        exploded_df.select(*other_columns, "number", "match.*")
        .where(F.col("value").isNotNull())
        .select(
            "doc_id",
            "kind",
            "number",
            "value",
            (F.length("before") + F.length("value")).alias("characters"),
            (F.octet_length("before") + F.octet_length("value")).alias("bytes"),
            *extra_columns,
        )
    )
    window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = lengths_df.withColumns(
        {
            "end": F.sum("characters").over(window),
            "end_byte": F.sum("bytes").over(window),
        }
    )
    return offsets_df.withColumns(
        {
            "start": F.col("end") - F.length("value"),
            "first_byte": F.col("end_byte") - F.octet_length("value"),
        }
    )


def _passes_luhn(digits: Column) -> Column:
    def add_digit(total: Column, position: Column) -> Column:
        digit = (F.ascii(F.substring(digits, -position, 1)) - ord("0")) * (
            2 - position % 2
        )
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def find_entity_mentions(docs: DataFrame, context_chars: int) -> DataFrame:
    """Return the span of every valid match, with a hash of its ``entity`` and the surrounding words as ``context``."""
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.when(
                F.col("text").rlike(prefilter), _extract_matches(F.lit(pattern))
            ).alias("matches"),
        )
        for kind, (prefilter, pattern) in ENTITY_PATTERNS.items()
    ]
    before, after = F.col("before"), F.col("after")
    left = F.when(
        F.length(before) > context_chars,
        F.regexp_replace(F.right(before, F.lit(context_chars)), r"^\S*", ""),
    )
    right = F.when(
        F.length(after) > context_chars,
        F.regexp_replace(F.left(after, F.lit(context_chars)), r"(?<!\S)\S*+\z", ""),
    )
    context = F.lower(
        F.concat_ws(" ", left.otherwise(before), right.otherwise(after))
    ).alias("context")
    matches_df = _explode_matches_with_offsets(
        docs.select("doc_id", F.inline(F.array(*matches_by_kind))), context
    )

    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_valid = (
        F.when(
            kind == "ip",
            F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
            ),
        )
        .when(
            kind == "card",
            F.when(
                F.length(digits).between(13, 19), evaluate_once(digits, _passes_luhn)
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    entity_hash = F.xxhash64(
        kind, F.when(kind.isin("card", "phone"), digits).otherwise(F.lower(value))
    )
    return matches_df.where(is_valid).select(
        *_SPAN_COLUMNS, entity_hash.alias("entity"), "context"
    )


def _find_secret_mentions(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the spans that a secret scan with ``rules`` reports, without using Python UDFs."""

    def match_rule(rule: SecretRule) -> Column:
        groups = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
        meets_min_length = F.transform(
            groups, lambda group: F.length(group) >= rule.min_length
        ).alias("counts")
        matches = _extract_matches(F.lit(rule.pattern)).alias("matches")
        return F.when(
            F.col("text").rlike(rule.pattern),
            F.struct(F.lit(rule.kind).alias("kind"), meets_min_length, matches),
        )

    matches_df = docs.select("doc_id", F.inline(F.array(*map(match_rule, rules))))
    spans_df = _explode_matches_with_offsets(
        matches_df, F.get("counts", F.col("number")).alias("counts")
    )
    return spans_df.where("counts").select(
        *_SPAN_COLUMNS, F.lit(SECRET_PLACEHOLDER).alias("replacement")
    )


def find_disclosing_terms(
    docs: DataFrame, mentions: DataFrame, config: DisclosureConfig, work: WorkTables
) -> DataFrame:
    """Return each ``term`` that discloses an entity, with its maximum PMI / IC ratio as ``disclosed``."""
    context_terms_df = mentions.select(
        "entity",
        "doc_id",
        F.xxhash64("context").alias("wording"),
        F.explode(_extract_terms(F.col("context"))).alias(TERM_KIND),
    )
    pairs_df = context_terms_df.groupBy("entity", TERM_KIND).agg(
        F.count_distinct("doc_id").alias("together"),
        F.count_distinct("wording").alias("contexts"),
    )
    pairs_df = work.table(pairs_df.where(F.col("contexts") >= config.min_contexts))
    postings_df = docs.select(
        F.explode(_extract_terms(F.lower("text"))).alias(TERM_KIND)
    )
    term_counts_df = postings_df.groupBy(TERM_KIND).agg(F.count("*").alias("with_term"))
    # An inner join sees one row per term. Spark would push a semi join below the aggregation, onto every posting.
    term_counts_df = work.table(
        term_counts_df.join(pairs_df.select(TERM_KIND).distinct(), TERM_KIND)
    )
    entity_counts_df = mentions.groupBy("entity").agg(
        F.count_distinct("doc_id").alias("with_entity")
    )

    counts_df = lookup(
        lookup(pairs_df, term_counts_df, [TERM_KIND], "inner"),
        entity_counts_df,
        ["entity"],
        "inner",
        sized_by=pairs_df,
    )
    information_content = F.log(docs.count() / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    scores_df = counts_df.groupBy(TERM_KIND).agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosed")
    )
    return work.table(scores_df.where(F.col("disclosed") >= 1 / config.alpha))


def _build_replacements(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Map each term to a non-disclosing ``broader`` term, falling back to the redaction placeholder."""
    if taxonomy is None:
        return terms.select(TERM_KIND, F.lit(REDACTED_PLACEHOLDER).alias("replacement"))
    disclosing_df = terms.select(F.col(TERM_KIND).alias("risky"))
    taxonomy = taxonomy.select(F.lower(TERM_KIND).alias(TERM_KIND), "broader")
    safe_df = taxonomy.join(
        disclosing_df, F.lower("broader") == disclosing_df.risky, "left_anti"
    )
    broader_df = safe_df.groupBy(TERM_KIND).agg(F.min("broader").alias("broader"))
    return terms.join(broader_df, TERM_KIND, "left").select(
        TERM_KIND,
        F.coalesce("broader", F.lit(REDACTED_PLACEHOLDER)).alias("replacement"),
    )


def _find_term_mentions(
    docs: DataFrame, replacements: DataFrame, work: WorkTables
) -> DataFrame:
    """Return the spans of all disclosing terms. Each document is searched only for the spellings it contains."""
    spellings_df = docs.select(
        "doc_id", F.explode(_extract_terms(F.col("text"))).alias("spelling")
    )
    disclosing_df = lookup(
        spellings_df.withColumn(TERM_KIND, F.lower("spelling")),
        replacements,
        [TERM_KIND],
        "inner",
    )
    replacement_map = F.map_from_entries(
        F.collect_list(F.struct("spelling", "replacement"))
    ).alias("replacements")
    doc_replacements_df = work.table(
        disclosing_df.groupBy("doc_id").agg(replacement_map)
    )
    alternation = F.array_join(F.map_keys("replacements"), "|")
    pattern = F.concat(
        F.lit(f"(?<!{_TERM_CHARACTER_PATTERN})(?:"),
        alternation,
        F.lit(f")(?!{_TERM_CHARACTER_PATTERN})"),
    )
    matches_df = docs.join(doc_replacements_df, "doc_id").select(
        "doc_id",
        F.lit(TERM_KIND).alias("kind"),
        "replacements",
        _extract_matches(pattern).alias("matches"),
    )
    return _explode_matches_with_offsets(
        matches_df, F.col("replacements")[F.col("value")].alias("replacement")
    ).select(*_SPAN_COLUMNS, "replacement")


def _collect_edits(mentions: DataFrame) -> DataFrame:
    """Collect each document's mentions as sorted edits. ``copy_from`` is the maximum end byte of earlier mentions."""
    window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    previous_end = F.coalesce(
        F.max("end_byte").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    numbered_df = mentions.withColumns(
        {"copy_from": previous_end, "number": F.row_number().over(window)}
    )
    filtered_df = numbered_df.where(
        (F.col("kind") != TERM_KIND) | (F.col("end_byte") > F.col("copy_from"))
    )
    edit = F.struct(
        "number", "kind", "start", "end", "copy_from", "first_byte", "replacement"
    )
    return filtered_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(edit)).alias("edits"),
        F.max("end_byte").alias("rest"),
    )


def _apply_edits(text: Column, edits: Column, tail_offset: Column) -> Column:
    """Apply the edits by byte offset, since locating a code point requires a scan from the start of the text."""

    def rebuild_text(text_bytes: Column) -> Column:
        def build_segment(edit: Column) -> Column:
            unchanged = F.substring(
                text_bytes,
                edit["copy_from"].cast("int") + 1,
                (edit["first_byte"] - edit["copy_from"]).cast("int"),
            )
            return F.when(
                edit["first_byte"] >= edit["copy_from"],
                F.concat(unchanged.cast("string"), edit["replacement"]),
            )

        tail = F.substring(
            text_bytes, tail_offset.cast("int") + 1, F.length(text_bytes)
        ).cast("string")
        return F.concat(F.array_join(F.transform(edits, build_segment), ""), tail)

    return F.when(edits.isNull(), text).otherwise(
        evaluate_once(text.cast("binary"), rebuild_text)
    )


def sanitize(
    docs: DataFrame,
    config: DisclosureConfig | None = None,
    taxonomy: DataFrame | None = None,
    secrets: Sequence[SecretRule] = (),
) -> DataFrame:
    """Add the detected PII ``spans`` and a ``sanitized_text`` in which they are masked.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points; spans are sorted by start. An entity is
    generalized to its kind, such as ``[EMAIL]``. A disclosing term is replaced by its ``broader`` term in ``taxonomy``
    if that term is non-disclosing, and otherwise by ``[REDACTED]``. Matches of the rules in ``secrets`` become
    ``[SECRET]``. Overlapping spans share a single replacement.

    Null text is treated as empty, and texts are searched in full regardless of length. Rows with a null id are dropped,
    and duplicate ids keep the row with the greatest text. Other columns pass through unless they share a name with an
    added column. Empty input gives empty output.
    """
    config = config or DisclosureConfig()
    docs = deduplicate_by_id(docs)
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts_df = docs.select("doc_id", text.alias("text"))
    with WorkTables(docs.sparkSession, "personal-data") as work:
        entities_df = work.table(find_entity_mentions(texts_df, config.reach))
        terms_df = find_disclosing_terms(texts_df, entities_df, config, work)
        mentions_df = entities_df.select(
            *_SPAN_COLUMNS,
            F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement"),
        )
        if not terms_df.isEmpty():
            mentions_df = mentions_df.union(
                _find_term_mentions(
                    texts_df, work.table(_build_replacements(terms_df, taxonomy)), work
                )
            )
        if secrets:
            mentions_df = mentions_df.union(_find_secret_mentions(texts_df, secrets))
        edits_df = work.result(_collect_edits(mentions_df))

    joined_df, annotations = attach(docs, edits_df)
    spans = F.transform(
        annotations["edits"],
        lambda edit: F.struct(
            *(edit[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    new_columns = {
        "spans": F.coalesce(spans, F.array()),
        "sanitized_text": _apply_edits(text, annotations["edits"], annotations["rest"]),
    }
    return joined_df.withColumns(new_columns).drop(annotations)
