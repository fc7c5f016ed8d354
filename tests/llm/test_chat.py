"""Chat sequences: exact round trips of made-up conversations."""

import pytest
import tiktoken

from cohortlens.llm.bpe import SPLIT_PATTERN, read_ranks
from cohortlens.llm.chat import ChatTemplate, format_chats, read_chats
from cohortlens.llm.queries import vocabulary_file

SCHEMA = "conv_id long, turn int, role string, text string, ids string, roles int"


def frame(spark, messages):
    """Messages with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*m, "x", 1) for m in messages], SCHEMA)


def test_escapes_can_be_undone():
    template = ChatTemplate()
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<<s>", "a < b [c]", "<", "\\", "<|text|><|text|>", "[\\INST]", ""]
    for text in texts:
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(control in escaped for control in template.marks + template.foreign)
    assert template.escape("a < b [c]") == "a < b [c]"
    with pytest.raises(ValueError):
        ChatTemplate(foreign=("<<SYS>>",))


def test_sequences_read_back_as_the_original_turns(spark):
    path = vocabulary_file("byte_bpe_50k.tiktoken")
    messages = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "é <\\/s>"),
        (2, None, "assistant", "<"), (2, 0, "assistant", "\\/s>"), (2, 0, None, None), (2, 0, None, None), (3, 0, "user", "x " * 200_000),
        (None, 0, "<|end|>", "no conversation"),
    ]
    sequences = format_chats(frame(spark, messages), path)
    found = {r.conv_id: r for r in read_chats(sequences, path).collect()}
    assert list(zip(found[1].roles, found[1].texts)) == [(m[2], m[3]) for m in (messages[1], messages[0], messages[2])]
    assert found[1].loss_text == messages[0][3] + messages[2][3]
    assert list(zip(found[2].roles, found[2].texts)) == [("assistant", "<"), ("", ""), ("", ""), ("assistant", "\\/s>")]
    assert found[2].loss_text == "<\\/s>"
    assert found[3].texts == ["x " * 200_000] and found[3].loss_text == ""
    assert found[None].roles == ["<|end|>"]
    assert found[2].formatted == "<|turn|>assistant<|text|><<|end|><|turn|><|text|><|end|><|turn|><|text|><|end|><|turn|>assistant<|text|>\\/s><|end|>"
    assert format_chats(frame(spark, []), path).count() == 0


def test_segments_are_encoded_one_by_one(spark):
    path = vocabulary_file("byte_bpe_50k.tiktoken")
    ranks = read_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    row = format_chats(frame(spark, [(1, 0, "user", "Hello there"), (1, 1, "assistant", "Hi you")]), path).first()
    first = len(ranks)
    expected = [first, *plain("user"), first + 1, *plain("Hello there"), first + 2, first, *plain("assistant"), first + 1, *plain("Hi you"), first + 2]
    assert [int.from_bytes(row.ids[at : at + 4], "little") for at in range(0, len(row.ids), 4)] == expected
    assert list(row.loss_mask) == [0] * (len(expected) - 1 - len(plain("Hi you"))) + [1] * len(plain("Hi you")) + [0]
