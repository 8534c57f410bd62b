"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's multiline reader processes each file in a single task. Here each input split computes its
record boundaries for both possible initial states: inside and outside a quoted field. One summary
row per split is then used to resolve the actual state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.text import regexp_full_match
from tallyhouse.plans.scratch import materialize

_QUOTED_TEXT = '"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_OPEN_FIELD = f'(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}'

# One column per initial quote state (closed, open): 1 if the text ends inside a quoted field.
_QUOTE_STATE_COLUMNS = ("from_closed", "from_open")


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Combine `scan_files` output into one row per record, at the position of its first line.

    If a quote is still open at the end of a file, the lines from that record onward stay separate,
    so only the malformed line is lost.
    """
    text = F.col("line_text")
    text_variants = [text, F.concat(F.lit('"'), text)]
    transitions = lines.withColumn("split", F.col("line_no.split")).withColumns(
        {
            name: regexp_full_match(variant, _ENDS_IN_OPEN_FIELD).cast("int")
            for name, variant in zip(_QUOTE_STATE_COLUMNS, text_variants)
        }
    )
    split_window = Window.partitionBy("file", "split").orderBy("line_no.row")
    states = [
        F.struct(
            F.col(name).alias("open"),
            F.sum(1 - F.col(name)).over(split_window).alias("ended"),
        )
        for name in _QUOTE_STATE_COLUMNS
    ]
    line_states = _accumulate_quote_state(transitions, split_window).withColumn(
        "states", F.array(*states)
    )
    line_states = materialize(line_states, "csv-lines")

    file_window = Window.partitionBy("file").orderBy("split")
    last_line = F.max_by(
        F.struct(*_QUOTE_STATE_COLUMNS, "states"), "line_no.row"
    ).alias("last")
    splits = (
        line_states.groupBy("file", "split")
        .agg(last_line)
        .select("file", "split", "last.*")
    )
    entry_state = F.lag("from_closed", default=0).over(file_window).cast("int")
    state = F.col("states")[F.col("entry")]
    splits = _accumulate_quote_state(splits, file_window).withColumn(
        "entry", entry_state
    )
    splits = splits.select(
        "file",
        "split",
        "entry",
        (F.sum(state["ended"]).over(file_window) - state["ended"]).alias(
            "earlier_records"
        ),
        F.sum(state["ended"]).over(Window.partitionBy("file")).alias("all_records"),
    )

    record_no = (F.col("earlier_records") + state["ended"] + state["open"]).alias(
        "record"
    )
    unterminated_line_no = F.when(
        record_no > F.col("all_records"), F.col("line_no")
    ).alias("loose_line")
    record_lines = line_states.join(
        materialize(splits, "csv-splits"), ["file", "split"]
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    records = record_lines.groupBy("file", record_no, unterminated_line_no).agg(
        sorted_lines[0]["line_no"].alias("line_no"),
        F.array_join(sorted_lines["line_text"], "\n").alias("line_text"),
    )
    return records.select(*lines.columns)


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's `_QUOTE_STATE_COLUMNS` with the cumulative state through that row.

    A transition preserves the state, toggles it, or resets it to a fixed value. The cumulative
    state is the last reset value (or the initial state) with all subsequent toggles applied.
    """
    from_closed, from_open = map(F.col, _QUOTE_STATE_COLUMNS)
    with_toggle_counts = transitions.withColumn(
        "swaps", F.count_if(from_closed > from_open).over(window)
    )
    reset_value = F.when(from_closed == from_open, from_closed + F.col("swaps"))
    last_reset = F.last(reset_value, ignorenulls=True).over(window)
    cumulative_states = {
        name: (F.coalesce(last_reset, F.lit(initial_state)) + F.col("swaps")) % 2
        for initial_state, name in enumerate(_QUOTE_STATE_COLUMNS)
    }
    return with_toggle_counts.withColumns(cumulative_states).drop("swaps")
