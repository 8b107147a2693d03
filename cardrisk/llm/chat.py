"""Format conversations for training, with a loss mask that is aligned by token offsets.

A turn is rendered as ``<turn>role<text>text</turn>``. The three markers are special tokens, so no
token crosses a text boundary. A special token inside a role or text is escaped with a backslash
after its first character, as in ``<\\/turn>``. If backslashes are already there, one more is added.

Each conversation is rendered in full and encoded once. A binary search over the tokens' byte
offsets then finds the tokens within the span of each trained turn.
"""

import re
from collections.abc import Collection
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    isnull,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer

from cardrisk.functions.times import floor_div
from cardrisk.llm.batches import (
    lengths_to_offsets,
    prepare_workers,
    concat_ranges,
    to_lists,
)
from cardrisk.llm.columns import sanitize_text
from cardrisk.llm.tokenizing import make_batch_encoder, load_tokenizer
from cardrisk.operators.groups import join_salted
from cardrisk.operators.ordering import with_running_sums
from cardrisk.workspace import materialize_counted

TURN_START, TEXT_START, TURN_END = MARKERS = ("<turn>", "<text>", "</turn>")

_CACHE_BYTES = 48 * 2**20
_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_FORMATTED_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_PARSED_TYPE = pa.struct({"turns": _TURNS_TYPE, "loss_text": pa.string()})


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by id. A byte-level vocabulary has one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


class _ChatTemplate:
    """Chat template that escapes both the turn markers and the tokenizer's own special tokens."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = self._tokenizer = load_tokenizer(tokenizer_path)
        tokenizer.add_special_tokens(list(MARKERS))
        self._encode = make_batch_encoder(tokenizer, _CACHE_BYTES)
        self._token_bytes = _token_bytes(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        special_tokens = self._controls = [
            token.content for token in added_tokens if token.special
        ]
        lookarounds = [
            (f"(?<={re.escape(t[0])})", rf"(?=\\*{re.escape(t[1:])})")
            for t in special_tokens
        ]
        self._to_escape = re.compile(
            "|".join(lookbehind + lookahead for lookbehind, lookahead in lookarounds)
        )
        self._escaped = re.compile(
            "|".join(
                lookbehind + r"\\" + lookahead for lookbehind, lookahead in lookarounds
            )
        )

    def _escape(self, text: str) -> str:
        may_need_escaping = any(token[1:] in text for token in self._controls)
        return self._to_escape.sub(r"\\", text) if may_need_escaping else text

    def _unescape(self, text: str) -> str:
        return self._escaped.sub("", text) if "\\" in text else text

    def _decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _render(
        self, conversations: pa.Array, trained_roles: Collection[str]
    ) -> tuple[list[bytes], np.ndarray]:
        """Return the rendered texts and the byte spans of trained turns in their concatenation."""
        texts, spans, offset = [], [], 0
        for turns in conversations.to_pylist():
            rendered = []
            for turn in turns:
                header = (TURN_START + self._escape(turn["role"]) + TEXT_START).encode()
                text = self._escape(turn["text"]).encode()
                if turn["role"] in trained_roles:
                    spans.append(
                        (offset + len(header), offset + len(header) + len(text))
                    )
                rendered.append(header + text + TURN_END.encode())
                offset += len(rendered[-1])
            texts.append(b"".join(rendered))
        return texts, np.array(spans, np.int64).reshape(-1, 2)

    def format(
        self, conversations: pa.Array, trained_roles: Collection[str]
    ) -> pa.Array:
        texts, spans = self._render(conversations, trained_roles)
        formatted = pa.array(texts, pa.string())
        ids, offsets = self._encode(formatted)
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        if not np.array_equal(np.diff(token_starts[offsets]), list(map(len, texts))):
            raise ValueError(
                "the tokenizer must be byte-level, and must not alter the text"
            )
        span_starts, span_stops = np.searchsorted(token_starts, spans).T
        mask = np.zeros(len(ids), bool)
        mask[concat_ranges(span_starts, span_stops - span_starts)] = True
        columns = [formatted, to_lists(ids, offsets), to_lists(mask, offsets)]
        return pa.StructArray.from_arrays(columns, fields=list(_FORMATTED_TYPE))

    def read_back(self, ids: np.ndarray | None, mask: np.ndarray | None) -> tuple:
        if ids is None or mask is None:
            return [], ""
        # Runs alternate between false and true mask values, starting with false.
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        runs = [self._decode(run) for run in np.split(ids, boundaries)]
        turns = [
            tuple(map(self._unescape, turn))
            for turn in _TURN_PATTERN.findall("".join(runs))
        ]
        return turns, "".join(map(self._unescape, runs[1::2]))


@lru_cache(1)
def _load_template(tokenizer_path: str) -> _ChatTemplate:
    return _ChatTemplate(tokenizer_path)


def _collect_turns(df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
    turns = sort_array(collect_list("turn")).alias("turns")
    return (
        df.groupBy("conv_id", part.alias("part"))
        .agg(turns)
        .withColumn("whole", lit(is_whole))
    )


def _assemble_conversations(turns: DataFrame, part_chars: int) -> DataFrame:
    """Collect turns in order. Oversized conversations are sorted across tasks and split into parts."""
    role = sanitize_text("role").alias("role")
    text = sanitize_text().alias("text")
    df = turns.select(
        "conv_id",
        struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias("turn"),
        (length(role) + length(text) + len("".join(MARKERS)))
        .cast("long")
        .alias("size"),
    )
    sizes = df.groupBy("conv_id").agg(
        F.sum("size").alias("chars"), count("*").alias("rows")
    )
    oversized, oversized_count = materialize_counted(
        sizes.filter(col("chars") > part_chars)
    )
    if not oversized_count:
        return _collect_turns(df, lit(0).cast("long"), True)
    regular_rows, oversized_rows = (
        join_salted(df, oversized, ["conv_id"], how, "rows")
        for how in ("left_anti", "left_semi")
    )
    with_offsets = with_running_sums(
        oversized_rows.withColumn("end", col("size")), df.columns, ["end"]
    )
    start = col("end") - col("size")
    base_offsets = with_offsets.groupBy("conv_id").agg(F.min(start).alias("base"))
    part = floor_div(start - col("base"), part_chars)
    parts = _collect_turns(
        join_salted(with_offsets, base_offsets, ["conv_id"]), part, False
    )
    return _collect_turns(regular_rows, lit(0).cast("long"), True).unionByName(parts)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    trained_roles: Collection[str] = ("assistant",),
    part_chars: int = 2**20,
) -> DataFrame:
    """Render and tokenize conversations, given as rows of conv_id, turn, role and text.

    For each ``conv_id``, returns the ``formatted`` text, its ``token_ids``, and a ``loss_mask`` that
    is true for exactly the text tokens of ``trained_roles``. A tokenizer that is not byte-level, or
    that alters the text, fails the job.

    A conversation longer than ``part_chars`` is split at turn boundaries into rows with ``whole``
    set to false. Concatenating them in ``part`` order gives the unsplit result. Null roles and texts
    are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Empty input
    gives empty output.
    """
    prepare_workers(turns.sparkSession)
    roles = frozenset(trained_roles)

    def format_batch(conversations: pa.Array) -> pa.Array:
        return _load_template(tokenizer_path).format(conversations, roles)

    result = arrow_udf(format_batch, from_arrow_type(_FORMATTED_TYPE))("turns").alias(
        "result"
    )
    keys = ("conv_id", "part", "whole")
    return (
        _assemble_conversations(turns, part_chars)
        .select(*keys, result)
        .select(*keys, "result.*")
    )


def read_back(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``turns``, and the tokens selected by ``loss_mask`` into ``loss_text``.

    Both columns are unescaped, so they show the model's input and its training target.
    """
    prepare_workers(formatted.sparkSession)

    def decode_batch(ids: pa.Array, masks: pa.Array) -> pa.Array:
        template = _load_template(tokenizer_path)
        rows = zip(*(column.to_numpy(zero_copy_only=False) for column in (ids, masks)))
        return pa.array([template.read_back(*row) for row in rows], _PARSED_TYPE)

    parsed = arrow_udf(decode_batch, from_arrow_type(_PARSED_TYPE))(
        "token_ids", "loss_mask"
    )
    return formatted.withColumns(
        {"turns": parsed["turns"], "loss_text": parsed["loss_text"]}
    )
