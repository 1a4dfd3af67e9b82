"""Fill-in-the-middle examples (Bavarian et al., 2022): split a text into three parts and move the middle to the end.

The split points and format are derived from a hash of the document id, so results are deterministic across runs and
retries. A split point is a rank among the text's units, which the learned boundary index maps to a byte offset. No
shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.frames import evaluate_once, with_struct_fields
from cardlake.llm.learned_rank import index_boundaries, byte_offset_at_rank

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class InfillingConfig:
    """``percent`` is the percentage of texts to transform; ``spm_percent`` is the percentage of those in SPM order.

    Change ``seed`` to get different split points, e.g. for another epoch.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def __post_init__(self):
        for (i, left), (j, right) in product(enumerate(self.marks), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"The marks {left!r} and {right!r} can overlap, so a text could not be restored."
                )

    def draw(self, doc_id: Column) -> Column:
        """Derive four 32-bit pseudorandom values: two split points, whether to transform, and the output order."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        values = evaluate_once(
            digest,
            lambda hex_str: F.array(
                *(F.conv(hex_str.substr(n, 8), 16, 10) for n in (1, 9, 17, 25))
            ),
        )
        return values.cast("array<long>")

    def example(self, text: Column, index: Column, draws: Column) -> Column:
        """Build an example as a struct of ``form``, ``prefix_chars``, ``middle_chars`` and ``output``."""
        ranks = [draws[i] % (index["units"] + 1) for i in (0, 1)]
        split_points = F.array(
            byte_offset_at_rank(index, F.least(*ranks)).cast("int"),
            byte_offset_at_rank(index, F.greatest(*ranks)).cast("int"),
        )

        def split_text(offsets: Column) -> Column:
            data = text.cast("binary")
            spans = (
                (F.lit(0), offsets[0]),
                (offsets[0], offsets[1]),
                (offsets[1], F.length(data)),
            )
            return F.array(
                *(
                    F.substring(data, start + 1, end - start).cast("string")
                    for start, end in spans
                )
            )

        def format_example(parts: Column) -> Column:
            prefix = F.concat(F.lit(self.prefix_mark), parts[0])
            suffix = F.concat(F.lit(self.suffix_mark), parts[2])
            suffix_first = draws[3] % 100 < self.spm_percent
            context = F.when(suffix_first, F.concat(suffix, prefix)).otherwise(
                F.concat(prefix, suffix)
            )
            return _build_result_struct(
                F.when(suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST),
                F.length(parts[0]),
                F.length(parts[1]),
                F.concat(context, F.lit(self.middle_mark), parts[1]),
            )

        has_sentinel = (
            text.contains(self.prefix_mark)
            | text.contains(self.suffix_mark)
            | text.contains(self.middle_mark)
        )
        should_transform = (
            (draws[2] % 100 < self.percent) & (text != "") & ~has_sentinel
        )
        unchanged = _build_result_struct(F.lit(PLAIN), F.lit(None), F.lit(None), text)
        return F.when(
            should_transform,
            evaluate_once(evaluate_once(split_points, split_text), format_example),
        ).otherwise(unchanged)

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from an example."""

        def substring_after(sentinel: str, value: Column) -> Column:
            return F.substring_index(value, sentinel, -1)

        def substring_before(sentinel: str, value: Column) -> Column:
            return F.substring_index(value, sentinel, 1)

        context = substring_before(self.middle_mark, output)
        middle = substring_after(self.middle_mark, output)
        prefix = substring_before(
            self.suffix_mark, substring_after(self.prefix_mark, context)
        )
        suffix = substring_before(
            self.prefix_mark, substring_after(self.suffix_mark, context)
        )
        return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))


def _build_result_struct(
    form: Column, prefix_chars: Column, middle_chars: Column, output: Column
) -> Column:
    return F.struct(
        form.alias("form"),
        prefix_chars.cast("long").alias("prefix_chars"),
        middle_chars.cast("long").alias("middle_chars"),
        output.alias("output"),
    )


def fill_in_middle_indexed(
    indexed_docs: DataFrame, config: InfillingConfig | None = None
) -> DataFrame:
    """Like :func:`fill_in_middle`, for documents that already have a ``boundary_index``. Uses no Python UDFs."""
    config, text, index = (
        config or InfillingConfig(),
        F.coalesce("text", F.lit("")),
        F.col("boundary_index"),
    )
    example = evaluate_once(
        config.draw(F.col("doc_id")), lambda draws: config.example(text, index, draws)
    )
    return with_struct_fields(indexed_docs, example).withColumn(
        "n_units", index["units"]
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig | None = None, unit: str = "code point"
) -> DataFrame:
    """Add ``n_units``, the ``form`` (plain, psm or spm), ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    Texts are split on code point, word or line boundaries. Both lengths are in code points, and null for the plain
    form. Equal split points produce an empty middle. A text stays plain if it is empty, contains a sentinel token, or
    has a null id. Null text is treated as empty, and long texts are never truncated. Rows are processed independently,
    and duplicate rows get identical results. Other columns pass through unless an output column has the same name.
    Empty input returns an empty DataFrame.
    """
    indexed_docs = index_boundaries(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), unit
    )
    output_columns = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_columns
    ]
    return fill_in_middle_indexed(indexed_docs, config).select(
        *passthrough_columns, *output_columns
    )
