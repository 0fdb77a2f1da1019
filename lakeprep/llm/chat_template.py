r"""Format conversations as training text with a loss mask, and parse that text back into turns.

A turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. In the text, a ``<`` followed by zero
or more backslashes and ``|`` is escaped with an extra backslash, and the role is percent-encoded.
This prevents content from injecting control tokens, and both encodings are reversible.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    zip_with,
)

from lakeprep.llm.batches import arrow_schema, iter_rows
from lakeprep.llm.expressions import cumulative_sums

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"
_TURN_PATTERN = re.compile(
    f"{re.escape(_OPEN)}(.*?)\n(.*?){re.escape(_CLOSE)}", re.DOTALL
)
_DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint
"""


def format_conversations(turns: DataFrame, records_per_part: int = 256) -> DataFrame:
    """Format the output of ``normalize_turns`` as training text, ordering records by ``position``.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``, the code point offsets of the
    assistant's texts. A conversation normally produces one row. One with more than
    ``records_per_part`` records or positions is split across rows and tasks; concatenate the rows
    in ``part`` order to reconstruct it.

    Null positions sort last, ties on position are broken by ``turns``, and duplicate records are
    kept. A null ``conv_id`` is treated as a regular key. A conversation without turns produces an
    empty string. Other columns are ignored, and empty input returns no rows.
    """
    position = coalesce(col("position").cast("bigint"), lit(2**63 - 1))
    section = floor(position / records_per_part)
    records = turns.select(
        "conv_id", position.alias("position"), section.alias("section"), "turns"
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "position", "turns"
    )
    chunk_index = floor((row_number().over(section_window) - 1) / records_per_part)
    sorted_records = sort_array(collect_list(struct("position", "turns")))
    parts = (
        records.withColumn("piece", chunk_index)
        .groupBy("conv_id", "section", "piece")
        .agg(transform(flatten(sorted_records["turns"]), _escape_turn).alias("turns"))
    )
    formatted_turns = transform("turns", _format_turn)
    end_offsets = cumulative_sums(transform(formatted_turns, length))
    loss_spans = array_compact(zip_with("turns", end_offsets, _loss_span))
    return parts.select(
        "conv_id",
        struct("section", "piece").alias("part"),
        concat_ws("", formatted_turns).alias("formatted"),
        coalesce(loss_spans, array()).alias("loss_spans"),
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one ``(role, text)`` pair per turn."""
    return [
        (unquote_plus(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    """Reverse the control token escaping applied to a turn's text."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def compute_round_trip_digests(
    turns: DataFrame, records_per_part: int = 256
) -> DataFrame:
    """Format conversations, then hash the turns and loss span texts parsed back from the output.

    SHA-256 is sequential, so all parts of a conversation go to the same task. They are sorted
    (spilling to disk if needed) and then streamed one at a time.
    """
    parts = format_conversations(turns.repartition("conv_id"), records_per_part)
    schema_ddl = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}"
    )
    schema = arrow_schema(schema_ddl)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches, "formatted"), itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id, **_compute_digest(group)}
            for conv_id, group in conversations
        )
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in batched(digests, 10_000)
        )

    return parts.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_partition, schema_ddl
    )


def _escape_turn(turn: Column) -> Column:
    text = regexp_replace(turn["text"], r"<(\\*\|)", r"<\\$1")
    return struct(url_encode(turn["role"]).alias("role"), text.alias("text"))


def _format_turn(turn: Column) -> Column:
    return concat(lit(_OPEN), turn["role"], lit("\n"), turn["text"], lit(_CLOSE))


def _loss_span(turn: Column, turn_end: Column) -> Column:
    end = turn_end - len(_CLOSE)
    span = struct((end - length(turn["text"])).alias("start"), end.alias("end"))
    return when(turn["role"] == "assistant", span)


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
