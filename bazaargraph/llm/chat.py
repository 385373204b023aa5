"""Format conversations as loss-masked segments and validate role order with a state machine."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bazaargraph.llm.chat_template import END, START, ChatTemplate
from bazaargraph.llm.corpus import text_or_empty
from bazaargraph.operators.joins import broadcast_or_salted_join
from bazaargraph.operators.ordering import with_preceding_sum
from bazaargraph.sources.scratch import materialize

# Conversations are formatted in parts of roughly this size to bound row size and task memory.
PART_BYTES = 4 * 2**20

# Estimated per-turn overhead in addition to the text.
_TURN_BYTES = 64

_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")


def _collect_turns(turns_df: DataFrame, *keys: Column | str) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS)))
    return turns_df.groupBy(*keys).agg(sorted_turns.alias("turns"))


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into ``(key, part, n_parts, state, turns)`` rows.

    ``state`` is the state of the role state machine at the start of the part.
    """
    turn_size = F.octet_length("text").cast("long") + _TURN_BYTES
    sizes_df = turns_df.groupBy("key").agg(F.sum(turn_size).alias("size"))
    large_keys_df = materialize(
        sizes_df.where(F.col("size") > part_bytes).select("key")
    )
    n_large = large_keys_df.count()
    small_chats_df = broadcast_or_salted_join(
        turns_df,
        large_keys_df,
        n_large,
        "key",
        F.struct(*_TURN_SORT_COLUMNS),
        "left_anti",
    )
    single_part_df = _collect_turns(small_chats_df, "key").withColumns(
        {"part": F.lit(0), "n_parts": F.lit(1), "state": F.lit(None).cast("string")}
    )
    if not n_large:
        return single_part_df

    large_chats_df = broadcast_or_salted_join(
        turns_df,
        large_keys_df,
        n_large,
        "key",
        F.struct(*_TURN_SORT_COLUMNS),
        "left_semi",
    )
    offsets_df = with_preceding_sum(
        large_chats_df, ["key"], _TURN_SORT_COLUMNS, turn_size, "before"
    )
    parts_df = materialize(
        _collect_turns(
            offsets_df, "key", F.floor(F.col("before") / part_bytes).alias("cut")
        )
    )
    chat_window = Window.partitionBy("key")
    last_role = F.element_at("turns.role", -1).alias("last_role")
    part_metadata_df = parts_df.select("key", "cut", last_role).select(
        "key",
        "cut",
        (F.row_number().over(chat_window.orderBy("cut")) - 1).alias("part"),
        F.count("*").over(chat_window).cast("int").alias("n_parts"),
        F.lag("last_role").over(chat_window.orderBy("cut")).alias("state"),
    )
    return single_part_df.unionByName(
        parts_df.join(part_metadata_df, ["key", "cut"]).drop("cut")
    )


def _first_invalid_transition(template: ChatTemplate) -> Column:
    """Run the state machine over a part's roles and return the first invalid transition, if any."""

    def apply_transition(acc: Column, role: Column) -> Column:
        state_names = F.coalesce(acc["state"], F.lit(START)), F.coalesce(
            role, F.lit(END)
        )
        error = F.when(
            ~template.allows(acc["state"], role), F.concat_ws(" -> ", *state_names)
        )
        return F.struct(
            role.alias("state"), F.coalesce(acc["fault"], error).alias("fault")
        )

    null_string = F.lit(None).cast("string")
    is_last = F.col("part") == F.col("n_parts") - 1
    roles = F.when(is_last, F.array_append("turns.role", null_string)).otherwise(
        F.col("turns.role")
    )
    return F.aggregate(
        roles, F.struct("state", null_string.alias("fault")), apply_transition
    )["fault"]


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, n_parts, fault, segments)``.

    The ``(text, loss)`` segments concatenate to the formatted text. ``fault`` is the first role
    transition that the template rejects, or null if the order is valid; the conversation is fully
    formatted either way. A conversation larger than ``part_bytes`` is split into multiple rows at
    turn boundaries, and is valid if ``fault`` is null in all of them.

    Turns are ordered by number, nulls last, then by role and text; duplicates are kept. A null role
    or text is treated as empty, and rows with a null id form one conversation. Other columns are
    ignored.
    """
    turns_df = turns_df.select(
        F.struct("conv_id").alias("key"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turn_segments = F.transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    return _split_into_parts(turns_df, part_bytes).select(
        "key.conv_id",
        "part",
        "n_parts",
        _first_invalid_transition(template).alias("fault"),
        F.flatten(turn_segments).alias("segments"),
    )


def formatted_text() -> Column:
    """Concatenate the segments of a ``format_chats`` row into the formatted text."""
    return F.array_join("segments.text", "")


def _multipart_digests(parts_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Compute digests for multi-part conversations, using the schema of ``reference_df``.

    Parts must be hashed in order, but hashing is incremental, so they are not buffered.
    """
    arrow_schema = to_arrow_schema(reference_df.schema)

    def digest_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
        hashers = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        first_error = None
        for part in parts:
            hashers["turns_sha256"].update(part["transcript"].encode())
            hashers["loss_sha256"].update(part["learned"].encode())
            totals = {name: total + part[name] for name, total in totals.items()}
            first_error = first_error or part["fault"]
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        return {"conv_id": conv_id, "fault": first_error, **totals, **digests}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        results = (
            digest_conversation(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        while output_rows := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(digest_partition, reference_df.schema)


def chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and compute audit counts and hashes per conversation.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each parsed turn.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of segments with ``loss`` set.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parts_df = (
        formatted_df.withColumn("text", formatted_text())
        .withColumn("turns", template.parsed(F.col("text")))
        .withColumn("learned", template.unescaped(F.array_join(loss_texts, "")))
        .withColumns(
            {
                "transcript": F.array_join(lines, ""),
                "n_turns": F.size("turns").cast("long"),
                "loss_chars": F.length("learned").cast("long"),
                "formatted_chars": F.length("text").cast("long"),
            }
        )
        .drop("segments", "text", "turns")
    )
    single_part_df = parts_df.where(F.col("n_parts") == 1).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "fault",
    )
    return single_part_df.union(
        _multipart_digests(parts_df.where(F.col("n_parts") > 1), single_part_df)
    )
