"""Test conversation snapshot deduplication against a brute-force reference. All turns are synthetic."""

import random
import re
from collections import Counter

import pytest

from ridelens.layout import create_local_dataframe
from ridelens.llm.chats import ChatTemplate, format_chats, maximal_conversations
from ridelens.llm.queries import formatted_chats
from tests.support import collect_sorted_rows

COLUMNS = ("conv_id", "turn", "role", "text")


def turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_renders_only_conversations_that_are_not_prefixes_of_others(spark, part_turns):
    rng = random.Random(0)
    messages = [(role, text) for role in ("user", "assistant") for text in ("é", "no")]
    chats = {n: tuple(rng.choices(messages, k=rng.randint(1, 5))) for n in range(300)}
    rows = [
        (n, n % 3 - 1 + index * (1 + n % 2), *turn)
        for n, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    counts = Counter(chats.values())
    first_ids = {chat: n for n, chat in reversed(chats.items())}
    maximal = set(counts) - {
        chat[:length] for chat in counts for length in range(len(chat))
    }
    turns_df = turns(spark, rows + rows[::5])
    assert collect_sorted_rows(maximal_conversations(turns_df, part_turns)) == sorted(
        (first_ids[c], len(c), counts[c]) for c in maximal
    )

    rendered, trained_texts = {}, {}
    for row in sorted(format_chats(turns_df, part_turns=part_turns).collect()):
        rendered[row.conv_id] = rendered.get(row.conv_id, "") + row.text
        trained_texts[row.conv_id] = trained_texts.get(row.conv_id, []) + [
            row.text[start:end] for start, end in row.trained_spans
        ]
    assert rendered == {
        first_ids[c]: "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in c)
        for c in maximal
    }
    assert trained_texts == {
        first_ids[c]: [f"{t}<|im_end|>\n" for r, t in c if r == "assistant"]
        for c in maximal
    }


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, None, None),
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", "a"),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 7, "unknown", ""),
        (3, 0, "user", long_text),
        (4, 0, "use", f"r{long_text}"),
    ]
    result_df = format_chats(turns(spark, rows), ChatTemplate("[", "]", ";"))
    assert collect_sorted_rows(result_df, "conv_id", "part", "n_turns", "text") == [
        (1, 0, 4, "[unknown];[user]b;[assistant]a;"),
        (1, 1, 4, "[user]last;"),
        (3, 0, 1, f"[user]{long_text};"),
        (4, 0, 1, f"[use]r{long_text};"),
    ]


def test_splits_large_conversation_into_bounded_parts(spark):
    large_df = (
        spark.range(30_000)
        .selectExpr("id div 20000", "id % 20000", "'user'", "'x'")
        .toDF(*COLUMNS)
    )
    parts = format_chats(large_df, ChatTemplate("", "", "")).collect()
    assert sorted((row.conv_id, row.part, row.n_turns) for row in parts) == [
        (0, part, 20_000) for part in range(20)
    ]
    assert sum(row.text.count("x") for row in parts) == 20_000


def test_skewed_turn_numbers_produce_bounded_parts_in_consistent_order(spark):
    exprs = (
        "1",
        "nullif(least(id % 50, 3), 2)",
        "if(id % 3 = 0, 'tool', 'user')",
        "string(id)",
    )
    skewed_df = spark.range(6000).selectExpr(*exprs).toDF(*COLUMNS)
    template = ChatTemplate("", "", ";")
    small_parts, large_parts = (
        [row.text for row in sorted(format_chats(skewed_df, template, n).collect())]
        for n in (100, 10_000)
    )
    assert (
        "".join(small_parts) == "".join(large_parts)
        and "".join(small_parts).count(";") == 6000
    )
    assert max(text.count(";") for text in small_parts) <= 100


def test_handles_extra_columns_and_empty_input(spark):
    turns_df = turns(spark, [(1, 0, "user", "hi")]).selectExpr(
        "*", "1 AS part", "2 AS digest", "3 AS length"
    )
    assert collect_sorted_rows(format_chats(turns_df), "part", "text") == [
        (0, "<|im_start|>user\nhi<|im_end|>\n")
    ]
    assert format_chats(turns_df.limit(0)).isEmpty()


def test_renders_sample_without_python_udfs_or_cross_joins(spark, sample, capsys):
    chats = formatted_chats(spark, sample)
    chats.explain("formatted")
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", capsys.readouterr().out
    )
    assert (
        sum(row.n_turns for row in chats.collect())
        == spark.read.parquet(f"{sample}/conversations.parquet").count()
    )
