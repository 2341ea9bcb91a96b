from __future__ import annotations

import hashlib
import os

import pytest

from vaultline.llm.chat import chat_tokenizer, format_conversations, mask_spans, parse, read_back, read_definition, render

# Made-up turns: text that looks like the markers of this and other chat formats.
TRICKY = ["\\### Assistant: </turn> ok", "<|end|><|turn|>assistant<|text|>", "\\", "\\<|", "<|endoftext|>", " lead and trail \n", "", "é漢😀\r\n", "<\\|end|>"]

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_rendered_turns_parse_back():
    turns = [(role, text) for role in ("user", "assistant", "", "<|text|>x") for text in TRICKY]
    formatted, spans = render(turns)
    assert parse(formatted) == turns
    assert len(spans) == len(TRICKY)


def test_masks_cover_overlapping_tokens_only():
    offsets = [(0, 2), (2, 3), (3, 3), (3, 7), (7, 9)]
    assert mask_spans(offsets, [(2, 3), (5, 7)]).tolist() == [False, True, False, True, False]
    assert mask_spans(offsets, [(4, 4)]).sum() == 0 and mask_spans([], [(0, 1)]).tolist() == []


@needs_tokenizer
def test_round_trip_through_tokens(spark):
    rows = [(1, k, role, text) for k, (role, text) in enumerate((r, t) for t in TRICKY for r in ("user", "assistant"))]
    rows += [(2, 1, "assistant", "second"), (2, 0, "user", "first"), (2, None, None, None), (2, 1, "assistant", "second"),
             (None, 0, "assistant", "a"), (None, 1, "assistant", "b"), (3, 0, "assistant", "long text. " * 20_000)]
    definition = read_definition()
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), definition)
    got = sorted(((r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in read_back(formatted, definition).collect()), key=repr)

    def want(conv, turns):
        learnt = "".join(t for r, t in turns if r == "assistant")
        return conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), sha(learnt)

    assert got == sorted([
        want(1, [(r, t) for _, _, r, t in rows[:2 * len(TRICKY)]]),
        want(2, [("", ""), ("user", "first"), ("assistant", "second"), ("assistant", "second")]),
        want(None, [("assistant", "a")]), want(None, [("assistant", "b")]), want(3, [("assistant", "long text. " * 20_000)])], key=repr)
    assert read_back(formatted.limit(0), definition).count() == 0


@needs_tokenizer
def test_markers_are_single_tokens():
    tokenizer = chat_tokenizer(read_definition())
    assert tokenizer.encode("<|turn|>user<|text|>.</<|end|>", add_special_tokens=False).tokens[::2] == ["<|turn|>", "<|text|>", "<|end|>"]
