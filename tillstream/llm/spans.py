"""Column expressions for text spans. Offsets are in code points and the end is exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    greatest,
    length,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tillstream.functions.arrays import prefix_scan, bind_once


def text_between(text: Column, start: Column, end: Column) -> Column:
    return substr(text, start + 1, end - start)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each run of overlapping or adjacent ``spans`` in ``text`` with ``replacement``.

    ``spans`` must be sorted by start.
    """

    def join_gaps(running_max_ends: Column) -> Column:
        gaps = zip_with(
            array_prepend(running_max_ends, 0),
            array_append(spans["start"], length(text)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        retained_gaps = F.filter(
            gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i % size(spans) == 0)
        )
        parts = transform(
            retained_gaps, lambda gap: text_between(text, gap["start"], gap["end"])
        )
        return array_join(parts, replacement)

    replaced_text = bind_once(prefix_scan(spans["end"], greatest), join_gaps)
    return when(size(spans) > 0, replaced_text).otherwise(text)
