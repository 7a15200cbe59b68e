"""Format conversations as training text with a loss mask, and parse them back, without UDFs.

Consecutive rows with the same role are merged into one turn, delimited by a separator token::

    ### user: Hello.<more>Are you there?</turn>
    ### assistant: Yes.</turn>

Control tokens inside a message are escaped with a backslash, and already escaped ones get another,
so a message cannot inject a turn and always round-trips exactly. Roles are URL-encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import N_BEFORE, running_total
from tocsin.sources.scratch import materialise_with_stats

_OPEN, _AFTER_ROLE, _MORE, _CLOSE = "### ", ": ", "<more>", "</turn>\n"
# Matches the prefix of a control token, up to where escape backslashes are inserted.
_CONTROL_TOKEN_PATTERN = r"(##(?=\\*# )|<(?=\\*(?:more|/turn)>))"

_TURNS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    df: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    segment_rows: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``segment``, ``n_segments``, the formatted ``text``, and ``loss_spans``:
    the spans of the messages from ``loss_roles``, in zero-based code points. Conversations with
    more than ``segment_rows`` rows are split into consecutive segments, numbered from 0, so that no
    task has to collect a very large conversation. Nothing is dropped or truncated.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    messages = df.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            *(
                F.nvl(F.col(name).cast("string"), F.lit("")).alias(name)
                for name in ("role", "text")
            ),
        ).alias("message"),
    )
    keys = ["conv_id", "segment", "n_segments"]
    return (
        _assign_segments(messages, segment_rows)
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .select(
            *keys,
            _render_pieces(_merge_turns(F.col("messages")), loss_roles).alias("pieces"),
        )
        .select(
            *keys,
            F.array_join("pieces.text", "").alias("text"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_messages(text: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of its original messages, in order."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, _AFTER_ROLE, 1)
        role = F.url_decode(F.substr(header, F.lit(len(_OPEN) + 1)))
        texts = F.split(F.substr(turn, F.length(header) + len(_AFTER_ROLE) + 1), _MORE)
        return F.transform(
            texts,
            lambda escaped: F.struct(
                role.alias("role"), _unescape(escaped).alias("text")
            ),
        )

    return F.flatten(F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(text, span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for auditing.

    Counts are summed over segments. A digest cannot be partially aggregated, so its whole input
    must fit in one task. For long conversations, the two digest inputs are collected separately.
    """
    parsed_df = formatted_df.select(
        "conv_id",
        "segment",
        "n_segments",
        parse_messages(F.col("text")).alias("messages"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "messages", lambda msg: F.concat_ws("\n", msg.role, msg.text, F.lit(""))
    )
    segments = parsed_df.withColumns(
        {
            "n_turns": F.size("messages").cast("long"),
            "turns": F.array_join(lines, ""),
            "loss_chars": F.length("loss").cast("long"),
        }
    )
    single_segment_df = segments.filter("n_segments = 1").select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_segment_df = segments.filter("n_segments > 1")
    digests_df = _aggregate_digests(
        multi_segment_df, "turns", ["n_turns", "formatted_chars"]
    ).unionByName(
        _aggregate_digests(multi_segment_df, "loss", ["loss_chars"]),
        allowMissingColumns=True,
    )
    agg_exprs = (F.max(name).alias(name) for name in single_segment_df.columns[1:])
    return single_segment_df.unionByName(digests_df.groupBy("conv_id").agg(*agg_exprs))


def _aggregate_digests(
    segments: DataFrame, text_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Per conversation, hash ``text_col`` in segment order with SHA-256 and sum ``count_cols``."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", text_col)))
    return segments.groupBy("conv_id").agg(
        F.sha2(F.array_join(sorted_segments[text_col], ""), 256).alias(
            f"{text_col}_sha256"
        ),
        *(F.sum(name).alias(name) for name in count_cols),
    )


def _assign_segments(messages: DataFrame, segment_rows: int) -> DataFrame:
    """Add ``segment`` and ``n_segments``. Only the rows of long conversations are numbered."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = messages.withColumn("key", F.struct("conv_id"))
    segment_counts = keyed_df.groupBy("key").agg(
        F.ceil(F.count("*") / segment_rows).alias("n_segments")
    )
    long_conversations = materialise_with_stats(segment_counts.filter("n_segments > 1"))
    single_segment_cols = {
        "segment": F.lit(0).cast("long"),
        "n_segments": F.lit(1).cast("long"),
    }
    if not long_conversations.n_rows:
        return messages.withColumns(single_segment_cols)
    single_segment_df = lookup(
        keyed_df, long_conversations, ["key"], "anti"
    ).withColumns(single_segment_cols)
    multi_segment = materialise_with_stats(
        lookup(keyed_df, long_conversations, ["key"], "inner")
    )
    numbered_df = running_total(multi_segment, ["message"], F.lit(1), ["conv_id"])
    segment = F.expr(f"{N_BEFORE} div {segment_rows}")
    return single_segment_df.unionByName(
        numbered_df.withColumn("segment", segment).drop(N_BEFORE)
    )


def _merge_turns(messages: Column) -> Column:
    """Merge consecutive sorted messages with the same role into turns, escaping their texts."""

    def append_message(turns: Column, message: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        texts = F.array(F.regexp_replace(message.text, _CONTROL_TOKEN_PATTERN, r"$1\\"))
        merged_turn = F.struct(
            message.role.alias("role"), F.concat(last_turn.texts, texts).alias("texts")
        )
        new_turn = F.struct(message.role.alias("role"), texts.alias("texts"))
        return F.when(
            last_turn.role == message.role,
            F.concat(F.slice(turns, 1, F.size(turns) - 1), F.array(merged_turn)),
        ).otherwise(F.concat(turns, F.array(new_turn)))

    return F.aggregate(messages, F.array().cast(_TURNS_TYPE), append_message)


def _render_pieces(turns: Column, loss_roles: Sequence[str]) -> Column:
    """Render turns as an array of delimiters and message texts, each with a loss flag."""

    def make_piece(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def render_turn(turn: Column) -> Column:
        header = F.concat(F.lit(_OPEN), F.url_encode(turn.role), F.lit(_AFTER_ROLE))
        body = F.transform(
            turn.texts,
            lambda text, index: F.array(
                make_piece(F.when(index == 0, header).otherwise(_MORE)),
                make_piece(text, turn.role.isin(*loss_roles)),
            ),
        )
        return F.concat(F.flatten(body), F.array(make_piece(F.lit(_CLOSE))))

    return F.flatten(F.transform(turns, render_turn))


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        length = F.length(piece.text)
        span = F.array(F.struct(acc.at.alias("start"), length.alias("length")))
        spans = F.when(piece.loss, F.concat(acc.spans, span)).otherwise(acc.spans)
        return F.struct((acc.at + length).alias("at"), spans.alias("spans"))

    initial = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS_TYPE).alias("spans"))
    return F.aggregate(pieces, initial, accumulate_spans, lambda acc: acc.spans)


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")
