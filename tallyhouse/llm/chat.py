r"""Format conversations as token ids with a loss mask, using the ChatML template.

    <|im_start|>role\ntext<|im_end|>\n

The template is never rendered as text. Roles and texts are encoded separately and the two markers
are inserted as special token ids, so no token spans a boundary and no text can inject a turn.
Control strings inside a text are escaped with a backslash (`<\|im_end|>`), which also keeps the
decoded form unambiguous and is reversed losslessly when decoding.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Batches, list_array, lengths_to_offsets, concat_ranges
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tokens import (
    Decoder,
    Encoder,
    WordSplit,
    encode_texts,
    load_tokenizer,
    cache_per_worker,
    split_before_spaces,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PART_KEY = ("conv_id", "stretch", "part")

_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in PART_KEY)
_FORMATTED_SCHEMA = (
    f"{_KEY_SCHEMA}, is_whole boolean, input_ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = (
    f"{_KEY_SCHEMA}, is_whole boolean, turns array<struct<role: string, text: string>>,"
    " loss_text string, formatted string"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)
_CHARS_PER_BATCH = 4 << 20

_Part = tuple[tuple, list[dict]]


class ChatTemplate:
    """ChatML template for one tokenizer, which must round-trip text losslessly.

    A marker missing from the vocabulary is assigned the next free id.
    """

    def __init__(self, vocabulary: str, split: WordSplit | None = None) -> None:
        self._tokenizer = load_tokenizer(vocabulary)
        self._tokenizer.add_special_tokens([TURN_START, TURN_END])
        self._tokenizer.encode_special_tokens = True
        self._encoder = Encoder(self._tokenizer, split)
        self._newline = self._encode(["\n"])[0]
        self.start_id, self.end_id = map(
            self._tokenizer.token_to_id, (TURN_START, TURN_END)
        )

    def assemble(
        self,
        roles: Sequence[str],
        texts: Sequence[str],
        trained_role: str,
        train_on_end: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the turns' concatenated token ids, their loss mask and the turn offsets."""
        n_turns = len(roles)
        unit_offsets = np.arange(n_turns + 1)
        headers = pa.array(
            [f"{_escape_role(role)}\n" for role in roles]
        ).dictionary_encode()
        header_ids = list_array(*encode_texts(self._tokenizer, headers.dictionary))
        header_ids = header_ids.take(headers.indices)
        segments = [
            (np.full(n_turns, self.start_id), unit_offsets),
            (
                header_ids.flatten().to_numpy(),
                lengths_to_offsets(header_ids.value_lengths()),
            ),
            self._encode([escape(text) for text in texts]),
            (np.full(n_turns, self.end_id), unit_offsets),
            (np.tile(self._newline, n_turns), unit_offsets * len(self._newline)),
        ]
        lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
        offsets = lengths_to_offsets(lengths.ravel())
        starts = offsets[:-1].reshape(lengths.shape)
        ids = np.empty(offsets[-1], np.int32)
        for index, (values, _) in enumerate(segments):
            ids[concat_ranges(starts[:, index], lengths[:, index])] = values

        # Build the mask as a prefix sum: +1 at the start of each trained span, -1 just after it.
        _, _, text_starts, text_ends, marker_ends = starts[
            [r == trained_role for r in roles]
        ].T
        deltas = np.zeros(len(ids), np.int8)
        deltas[text_starts] += 1
        deltas[marker_ends if train_on_end else text_ends] -= 1
        return ids, np.cumsum(deltas, dtype=np.int8) > 0, offsets[:: len(segments)]

    def decoder(self) -> Decoder:
        """Return a decoder whose vocabulary includes the two turn markers."""
        return Decoder(self._tokenizer)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder.encode(pa.array(texts, pa.string()))


def escape(text: str) -> str:
    """Add a backslash to every `<|name|>` control string, including already escaped ones."""
    return re.sub(r"<(?=\\*\|\w+\|>)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|\w+\|>)", "<", text)


def format_chats(
    turns_df: DataFrame,
    vocabulary: str,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    turns_per_part: int = 1024,
    split: WordSplit | None = split_before_spaces,
) -> DataFrame:
    """Tokenize rows of (`conv_id`, `turn`, `role`, `text`) into `input_ids` and `loss_mask`.

    The mask covers the texts of `trained_role`, plus their end markers if `train_on_end` is set. A
    conversation usually produces one row, flagged `is_whole`. To bound task memory, a longer one
    gets a row per `stretch` (a range of `turns_per_part` turn numbers), with extra `part`s if
    duplicate turn numbers exceed that size. Concatenating its rows in `PART_KEY` order, nulls last,
    gives the full conversation. The default `split` suits byte-level BPE; pass `None` for other
    tokenizers.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are kept as separate turns. Rows
    with a null `conv_id` form one conversation. Empty input produces empty output.
    """
    get_template = cache_per_worker(
        turns_df.sparkSession, vocabulary, lambda content: ChatTemplate(content, split)
    )

    def encode_batches(batches: Batches) -> Batches:
        for parts in _iter_part_batches(batches, turns_per_part):
            template = get_template()
            rows = [row for _, part in parts for row in part]
            roles = [row["role"] for row in rows]
            texts = [row["text"] for row in rows]
            ids, mask, turn_offsets = template.assemble(
                roles, texts, trained_role, train_on_end
            )
            offsets = turn_offsets[lengths_to_offsets([len(part) for _, part in parts])]
            keys = zip(*(key for key, _ in parts), strict=True)
            columns = [pa.array(values, pa.int64()) for values in keys]
            columns.append(
                pa.array([len(part) == part[0]["all_turns"] for _, part in parts])
            )
            columns += [list_array(ids, offsets), list_array(mask, offsets)]
            yield pa.record_batch(
                columns, names=[*PART_KEY, "is_whole", "input_ids", "loss_mask"]
            )

    df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.expr(f"turn DIV {turns_per_part}").alias("stretch"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty(),
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("conv_id", "stretch").alias("key")
    total_turns = F.sum("count").over(Window.partitionBy("conv_id")).alias("all_turns")
    counts_df = df.groupBy("conv_id", "stretch").count().select(join_key, total_turns)
    joined_df = (
        df.select(join_key, "*")
        .repartition("key")
        .join(counts_df, "key", "left")
        .drop("key")
    )
    return joined_df.sortWithinPartitions(*df.columns).mapInArrow(
        encode_batches, _FORMATTED_SCHEMA
    )


def decode_chats(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Decode the token ids of each `format_chats` row into `turns`, `loss_text` and `formatted`."""
    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    template = ChatTemplate(vocabulary)
    decoder = template.decoder()
    end_id = template.end_id

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["input_ids"].flatten().to_numpy()
            mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
            offsets = lengths_to_offsets(batch["input_ids"].value_lengths())
            decoded_texts = decoder.decode(ids, offsets)
            # Exclude end markers from the loss text, even when the mask covers them.
            loss_texts = _decode_masked_texts(
                decoder, ids, mask & (ids != end_id), offsets
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in (*PART_KEY, "is_whole")},
                    "turns": pa.array(
                        map(_parse_turns, decoded_texts), pa.list_(turn_type)
                    ),
                    "loss_text": loss_texts,
                    "formatted": decoded_texts,
                }
            )

    parts_df = formatted.select(*PART_KEY, "is_whole", "input_ids", "loss_mask")
    return parts_df.mapInArrow(decode_batches, _DECODED_SCHEMA)


def digest_chats(decoded_df: DataFrame) -> DataFrame:
    r"""Compute counts and digests per `decode_chats` conversation, to validate against the source.

    `turns_sha256` covers `role\ntext\n` of every turn, and `loss_sha256` the text under the mask.
    Single-row conversations are hashed before the shuffle. Hashing is sequential, so the parts of a
    multi-row conversation are streamed through one task in constant memory.
    """

    def digest_batches(batches: Batches) -> Batches:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        digests = (
            _digest_conversation(*conversation) for conversation in conversations
        )
        while rows := list(islice(digests, 4096)):
            batch = pa.RecordBatch.from_pylist(rows)
            yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))

    turn_texts = F.transform(
        "turns", lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))
    )
    texts = {"transcript": F.array_join(turn_texts, ""), "loss": F.col("loss_text")}
    row_digests = F.array(*(F.sha2(text, 256) for text in texts.values()))
    parts_df = decoded_df.select(
        *PART_KEY,
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        *(F.when(~F.col("is_whole"), text).alias(name) for name, text in texts.items()),
        F.when(F.col("is_whole"), row_digests).alias("digests"),
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        *map(F.asc_nulls_last, PART_KEY)
    )
    return sorted_df.mapInArrow(digest_batches, _DIGEST_SCHEMA)


def _escape_role(role: str) -> str:
    """Escape a role, including any newlines, since a newline terminates the role header."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _parse_turns(formatted: str) -> list[tuple[str, str]]:
    turns = []
    for raw_turn in formatted.split(TURN_START)[1:]:
        role, text = map(
            unescape, raw_turn.removesuffix(f"{TURN_END}\n").split("\n", 1)
        )
        turns.append(
            (re.sub(r"\\(.)", lambda match: match[1].replace("n", "\n"), role), text)
        )
    return turns


def _decode_masked_texts(
    decoder: Decoder, ids: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> list[str]:
    """Decode each row's tokens under the mask. Unescape per span, to match how they were escaped."""
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    spans = map(unescape, decoder.decode(ids[mask], lengths_to_offsets(ends - starts)))
    return [
        "".join(islice(spans, n_spans))
        for n_spans in np.diff(np.searchsorted(starts, offsets))
    ]


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_part_batches(batches: Batches, turns_per_part: int) -> Iterator[list[_Part]]:
    """Split sorted turns into keyed parts, batched by roughly `_CHARS_PER_BATCH` characters."""
    parts, n_chars = [], 0
    for key, rows in groupby(_rows(batches), itemgetter("conv_id", "stretch")):
        part_numbers = count()
        while part := list(islice(rows, turns_per_part)):
            parts.append(((*key, next(part_numbers)), part))
            n_chars += sum(len(row["text"]) + len(TURN_START) for row in part)
            if n_chars >= _CHARS_PER_BATCH:
                yield parts
                parts, n_chars = [], 0
    if parts:
        yield parts


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        if not part["digests"]:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss"].encode())
        turns_sha256, loss_sha256 = part["digests"] or (
            turns_hash.hexdigest(),
            loss_hash.hexdigest(),
        )
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_sha256,
        "loss_chars": loss_chars,
        "loss_sha256": loss_sha256,
        "formatted_chars": formatted_chars,
    }
