"""Format conversations for training, with a loss mask over the assistant's words.

A conversation is rendered as one string, in which markers enclose each turn's role and
text; whatever looks like a marker inside a role or text is escaped.  The string is encoded
once, and the tokenizer's character offsets are matched with the spans of the assistant's
texts by binary search.  The markers are special tokens of their own, so no token reaches
over the edge of a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from vaultline.sources.tables import read_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURN_PATTERN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without the opening of any marker."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: Sequence[tuple[str, str]], learn_from: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where the texts of the role to learn from lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learn_from:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a rendered string was made from."""
    return [(unescape(role), unescape(text)) for role, text in TURN_PATTERN.findall(formatted)]


def chat_tokenizer(definition: str) -> Tokenizer:
    """The byte-level tokenizer of a JSON definition, with the markers as further special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    # Offsets then cover white space too, so that they add up to the whole string.
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def mask_spans(offsets: Sequence[tuple[int, int]], spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Which tokens overlap one of the spans; both lists are in order."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    mask = np.zeros(len(starts), bool)
    for begin, end in spans:
        if begin < end:
            mask[np.searchsorted(ends, begin, "right"):np.searchsorted(starts, end, "left")] = True
    return mask


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON definition from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def format_conversations(rows: DataFrame, definition: str, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, token_ids, loss_mask) for each conversation.

    ``rows`` has a row per turn.  Turns are put in order, those without a number first, and
    equal numbers by role and text; a repeated row is a repeated turn.  A null role or text
    is empty.  Each row without a conversation id is a conversation of its own.
    """
    kind = rows.schema[conv_id].dataType.simpleString()
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    whole = rows.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).alias("conv")).agg(
        F.array_sort(F.collect_list(one)).alias("turns"))
    single = rows.where(F.col(conv_id).isNull()).select(F.col(conv_id).alias("conv"), F.array(one).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(definition)
        for batch in batches:
            strings, ids, masks = [], [], []
            for turns in batch.column("turns"):
                formatted, spans = render([(t["role"], t["text"]) for t in turns.as_py()], learn_from)
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                strings.append(formatted)
                ids.append(encoded.ids)
                masks.append(mask_spans(encoded.offsets, spans))
            yield pa.RecordBatch.from_arrays([
                batch.column("conv"), pa.array(strings, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                pa.array(masks, pa.list_(pa.bool_()))], ["conv", "formatted", "token_ids", "loss_mask"])

    return whole.unionByName(single).mapInArrow(
        run, f"conv {kind}, formatted string, token_ids array<int>, loss_mask array<boolean>").withColumnRenamed("conv", conv_id)


def read_back(formatted: DataFrame, definition: str, conv_id: str = "conv_id") -> DataFrame:
    """What training sees of each formatted conversation: its turns, and the text under the mask.

    The turns are parsed from the string and the text is decoded from the masked tokens, so
    the digests show whether a format loses or adds anything.
    """
    kind = formatted.schema[conv_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(definition)
        for batch in batches:
            found = []
            for string, ids, mask in zip(*(batch.column(c) for c in ("formatted", "token_ids", "loss_mask"))):
                turns = parse(string.as_py())
                masked = ids.values.to_numpy()[mask.values.to_numpy(zero_copy_only=False).astype(bool)]
                learnt = unescape(tokenizer.decode(masked.tolist(), skip_special_tokens=False))
                found.append((
                    len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(string.as_py())))
            columns = [pa.array(c) for c in zip(*found)]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("conv"), *columns], [
                    "conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.withColumnRenamed(conv_id, "conv").mapInArrow(
        run, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    ).withColumnRenamed("conv", conv_id)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations with the default tokenizer and read them back."""
    definition = read_definition()
    return read_back(format_conversations(rows, definition), definition)


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``conversations`` table formatted for training."""
    return format_conversations(read_table(spark, tables_dir, "conversations"), read_definition())
