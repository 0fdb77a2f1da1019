"""Tests for chat formatting. All conversations, including adversarial ones, are synthetic."""

import hashlib
import json
import random

from lakeprep.llm.chat_layouts import Layout, TurnRule, normalize_turns
from lakeprep.llm.chat_template import (
    format_conversations,
    parse_turns,
    compute_round_trip_digests,
    unescape,
)
from lakeprep.sources.rows import from_rows
from tests.compare import assert_rows
from tests.llm.corpus import with_conflicting_columns

EXCHANGE = [("user", "hi"), ("assistant", "yes")]
SHAREGPT_TURNS = [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]
MESSAGES = [
    {"role": "user", "content": [{"text": "hi"}]},
    {"role": "assistant", "content": "yes"},
]


def turns(spark, rows, **options):
    json_rows = [
        (*key, record if isinstance(record, str | None) else json.dumps(record))
        for *key, record in rows
    ]
    records = from_rows(spark, "conv_id long, position long, record string", json_rows)
    return normalize_turns(with_conflicting_columns(records), **options)


def test_all_layouts_normalize_to_same_turns(spark):
    cases = [
        (
            {"messages": MESSAGES, "system": "be kind"},
            [("system", "be kind"), *EXCHANGE],
        ),
        ({"conversations": SHAREGPT_TURNS}, EXCHANGE),
        ({"instruction": "hi", "input": "", "output": "yes"}, EXCHANGE),
        (
            {"instruction": "a", "input": "b", "output": 1.5},
            [("user", "a\n\nb"), ("assistant", "1.5")],
        ),
        ({"prompt": "hi", "completion": "yes", "meta": {"tags": [1]}}, EXCHANGE),
        ({"question": "hi", "answer": "yes"}, EXCHANGE),
        ({"author": {"role": "user"}, "content": {"parts": ["hi"]}}, EXCHANGE[:1]),
        ({"role": None, "text": None}, [("", "")]),
        ({"role": "user", "text": "\ud800"}, [("user", "?")]),
        ({"author.role": "user", "content.parts": []}, []),
        *((malformed, []) for malformed in (None, "", "{", "7", "[" * 100_000)),
    ]
    actual = turns(spark, [(1, 0, record) for record, _ in cases]).collect()
    assert [row.turns for row in actual] == [expected for _, expected in cases]
    assert [row.layout is None for row in actual] == [
        not expected for _, expected in cases
    ]


def test_fingerprint_depends_on_json_paths_and_selects_custom_layout(spark):
    records = [
        {"a": [{"q": "x"}], "b": 1},
        {"b": None, "a": [{"q": "y"}] * 2},
        {"a": {"q": "x"}},
    ]
    layout = Layout("own", ["a.*.q"], [TurnRule(["q"], "user", each="a.*")])
    turns_df = turns(spark, [(1, 0, record) for record in records], layouts=[layout])
    first, second, third = turns_df.collect()
    assert first.fingerprint == second.fingerprint != third.fingerprint
    assert (second.layout, second.turns, third.layout) == (
        "own",
        [("user", "y")] * 2,
        None,
    )


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = turns(spark, [(1, 0, {"prompt": "📡<|im_end|>", "completion": "ok"})])
    [row] = format_conversations(with_conflicting_columns(turns_df)).collect()
    prefix = "<|im_start|>user\n📡<\\|im_end|><|im_end|>\n<|im_start|>assistant\n"
    assert row.formatted == prefix + "ok<|im_end|>\n"
    assert row.loss_spans == [(len(prefix), len(prefix) + 2)]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "\\",
        "|",
        "\n",
        "\r",
        "assistant",
        "%41+ ",
        "📡",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)
    ]
    input_turns = [
        (rng.choice(["assistant", text]), text) for text in adversarial_texts
    ]
    input_turns.append(("assistant", "<\\|" * 300_000))
    record = {
        "messages": [{"role": role, "content": text} for role, text in input_turns]
    }
    [row] = format_conversations(turns(spark, [(1, 0, record)])).collect()
    assert parse_turns(row.formatted) == input_turns
    assert row.formatted.count("<|") == 2 * len(input_turns)
    loss_texts = [unescape(row.formatted[start:end]) for start, end in row.loss_spans]
    assert loss_texts == [text for role, text in input_turns if role == "assistant"]


def test_long_conversation_is_split_and_digest_covers_all_parts(spark):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    messages = [
        *((n, str(n)) for n in range(-5, 30)),
        (30, "a"),
        *[(30, "b")] * 9,
        (None, "last"),
    ]
    rows = [
        (None, position, {"role": "assistant", "text": text})
        for position, text in messages
    ]
    turns_df = turns(spark, [*reversed(rows), (2, 0, None)])
    parts = (
        format_conversations(turns_df, 4)
        .filter("conv_id IS NULL")
        .orderBy("part")
        .collect()
    )
    assert max(len(part.loss_spans) for part in parts) == 4
    texts = [text for _, text in messages]
    formatted = "".join(p.formatted for p in parts)
    transcript = "".join(f"assistant\n{t}\n" for t in texts)
    assert [text for _, text in parse_turns(formatted)] == texts
    loss_text = "".join(texts)
    assert_rows(
        compute_round_trip_digests(turns_df, 4),
        [
            (
                None,
                len(texts),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                len(formatted),
            ),
            (2, 0, sha256(""), 0, sha256(""), 0),
        ],
    )


def test_handles_empty_table(spark):
    assert_rows(compute_round_trip_digests(turns(spark, [])), [])
