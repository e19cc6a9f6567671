import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest

from lakeworks.llm import chat


def expected(rows):
    """Check figures from the rows themselves."""
    key = lambda v: (v is not None, v if v is not None else 0)
    rows = sorted(rows, key=lambda r: (key(r[0]), key(r[1]), r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
    out = {}
    for conv, turns in groupby(rows, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        said = "".join(text for role, text in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), digest(said))
    return out


@pytest.mark.parametrize("part", [4 << 20, 40])
def test_masks_hold_what_the_assistant_says(spark, patched, part):
    patched(chat, PART=part)
    rng = random.Random(4)
    bits = ["<turn>", "</turn>", "<says>", "<\\turn>", "<\\\\/turn>", "<", "\\", "turn>", " ", "\n", "  \n", ".", "é", "漢", "👩‍🚀", "ok", "Hello there"]
    text = lambda: "".join(rng.choices(bits, k=rng.choice([0, 1, 3, 12])))  # made-up turns
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "<turn>\n", None]), rng.choice([text(), text(), None]))
            for c in range(150) for t in range(rng.choice([1, 2, 7]))]
    rows += [(None, 1, "assistant", "a"), (None, None, "assistant", "b"), (7, 0, "user", "again"), (7, 0, "user", "again")]
    rows += [(1000, 5, "assistant", " " * 1_200_000 + "x"), (1000, 3, "user", "a" * 300_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "2 as ids")
    formatted = chat.format_conversations(frame.repartition(3))
    assert (formatted.agg({"part": "max"}).first()[0] > 0) == (part == 40)
    got = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(formatted).collect()}
    assert got == expected(rows)
    assert chat.read_back(chat.format_conversations(frame.limit(0))).count() == 0


def test_tokens_are_those_of_the_whole_text(spark):
    rows = [(1, 0, "user", "Is it so?"), (1, 1, "assistant", " Yes, it's </turn> so.\n")]  # a made-up chat
    row = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first()
    assert row.text == "<turn>user<says>Is it so?</turn><turn>assistant<says> Yes, it's <\\/turn> so.\n</turn>"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = chat.Encoder(file.read())
    ids, (span,) = np.array(row.ids), row.loss
    assert encoder.decode(ids) == row.text
    assert encoder.decode(ids[span.start:span.end]) == " Yes, it's <\\/turn> so.\n"
    assert ids[span.start - 1] == encoder.encode(chat.SAYS)[0] and ids[span.end] == encoder.encode(chat.END)[0]


def test_escaping_is_reversible():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(["<", "\\", "/", "turn>", "says>", "x"], k=8))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in (chat.TURN, chat.SAYS, chat.END))
