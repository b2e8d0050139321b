"""Tests for reply tree paths against a reference traversal, and chat template round trips. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from eventmart.llm.chat_template import parse_turns, format_turn_parts
from eventmart.llm.reply_trees import (
    audit_conversations,
    select_top_paths,
    format_conversations,
    format_paths,
)
from eventmart.operators.joins import ROWS_PER_SLICE_SETTING
from tests.llm.corpus import physical_plan, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_rows, settings


def create_messages_df(spark, rows):
    schema = "conv_id long, message_id long, parent_id long, role string, text string, score double"
    return with_conflicting_columns(create_df(spark, rows, schema))


def walk_all_paths(rows, branches):
    expected = Counter()
    for conv_id in {row[0] for row in rows}:
        tree, candidates = {row[1]: row for row in rows if row[0] == conv_id}, []
        for leaf in tree.keys() - {row[2] for row in tree.values()}:
            path = [leaf]
            while tree[path[0]][2] is not None:
                path.insert(0, tree[path[0]][2])
            candidates.append(
                (
                    -sum(tree[node][5] for node in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for rank, (neg_score, _, leaf, path) in enumerate(
            sorted(candidates)[:branches], start=1
        ):
            expected.update(
                (conv_id, leaf, rank, -neg_score, *step)
                for step in enumerate(path, start=1)
            )
    return expected


@pytest.mark.parametrize("branches", [2, None])
def test_paths_match_reference_traversal_on_deep_and_wide_trees(spark, branches):
    rng = random.Random(1)
    shapes = [
        (18, lambda n: n - 1),
        (300, lambda n: 0),
        (1, None),
        (80, lambda n: rng.randrange(n // 2, n)),
    ]
    rows = [
        (conv_id, n, get_parent(n) if n else None, "user", "", rng.randint(0, 3))
        for conv_id, (size, get_parent) in enumerate(shapes)
        for n in range(size)
    ]
    with settings(spark, {ROWS_PER_SLICE_SETTING: 50}):
        assert collect_multiset(
            select_top_paths(create_messages_df(spark, rows), branches)
        ) == walk_all_paths(rows, branches)


def test_formats_top_branch_with_loss_on_assistant_turns_only(spark):
    rows = [
        (1, 1, None, "user", "Say </s> & 😀", None),
        (1, 2, 1, "assistant", "No.", 0.2),
        (1, 3, 1, "assistant", "😀 [INST]", 0.9),
        (1, 4, 3, "user", None, None),
        (1, 5, 4, "assistant", "?", 0.5),
    ]
    formatted_df = format_conversations(create_messages_df(spark, rows))
    (row,) = formatted_df.collect()
    assert (row.leaf_id, row.branch_score, row.n_turns) == (5, 0.7, 4)
    assert row.formatted == (
        "[INST]user\nSay &#60;/s> &#38; 😀[/INST]<s>assistant\n😀 &#91;INST]</s>[INST]user\n[/INST]<s>assistant\n?</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀 &#91;INST]", "?"]
    transcript = "user\nSay </s> & 😀\nassistant\n😀 [INST]\nuser\n\nassistant\n?\n"
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "😀 [INST]?")
    )
    assert collect_rows(audit_conversations(formatted_df)) == [
        (1, 4, turns_hash, 9, loss_hash, len(row.formatted))
    ]
    assert "Python" not in physical_plan(formatted_df) and "Arrow" not in physical_plan(
        formatted_df
    )


def test_shuffles_text_once_and_salted_join_gives_same_output(spark):
    rows = [
        (1, 0, None, "user", "ask", 1.0),
        (1, 0, None, "user", "worse", 0.0),
        (2, 0, None, "user", "alone", 0.0),
    ]
    rows += [
        (conv_id, n, 0, "assistant", f"answer {n}", 0.0)
        for conv_id in (1, None)
        for n in range(1, 61)
    ]
    expected = Counter({(2, "[INST]user\nalone[/INST]"): 1})
    expected.update(
        (1, f"[INST]user\nask[/INST]<s>assistant\nanswer {n}</s>") for n in range(1, 61)
    )
    expected.update((None, f"<s>assistant\nanswer {n}</s>") for n in range(1, 61))
    messages_df = create_messages_df(spark, rows)
    paths_df = select_top_paths(messages_df, None)
    unsalted_df = format_paths(paths_df, messages_df).select("conv_id", "formatted")
    assert physical_plan(unsalted_df).count("Exchange") == 1
    assert collect_multiset(unsalted_df) == expected
    with settings(spark, {ROWS_PER_SLICE_SETTING: 20}):
        salted_df = format_paths(paths_df, messages_df).select("conv_id", "formatted")
        assert "_slice" in physical_plan(salted_df)
        assert collect_multiset(salted_df) == expected


def test_supports_separate_edge_and_text_tables(spark):
    edges_df = create_messages_df(
        spark, [(1, 1, None, None, None, None), (1, 2, 1, None, None, None)]
    ).drop("role", "text")
    rows = [(1, 2, "assistant", "hi"), (1, 3, "user", "on no path")]
    texts_df = create_df(
        spark, rows, "conv_id long, message_id long, role string, text string"
    )
    assert (
        format_paths(select_top_paths(edges_df), texts_df).first().formatted
        == "[INST]\n[/INST]<s>assistant\nhi</s>"
    )


def test_escaping_prevents_delimiter_injection(spark):
    fragments = ["", "<s>", "</s>", "[INST]", "[/INST]", "&", "&#60;", "&#38;", "#91;"]
    fragments += ["<", "/s>", "s>", "INST]", "\n", "é"]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [(role, text) for text in texts for role in ("assistant", text)]
    turn = F.concat(*format_turn_parts(F.col("role"), F.col("text")))
    parsed_df = create_df(spark, rows, "role string, text string").select(
        parse_turns(F.concat(turn, turn))
    )
    assert [list(map(tuple, turns)) for (turns,) in collect_rows(parsed_df)] == [
        [row, row] for row in rows
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", "x" * 10**6, float("nan")),
    ]
    rows += [(1, 1, 99, "user", "orphan", 0.0)] * 2 + [
        (1, None, 1, "user", "no id", 9.0)
    ]
    rows += [
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below", 0.0),
    ]
    rows += [
        (3, 1, None, "user", "worse", 1.0),
        (3, 1, None, "user", "better", 2.0),
        (3, 5, 5, "user", "loop", 9.0),
    ]
    assert dict(
        collect_rows(
            format_conversations(create_messages_df(spark, rows)).select(
                "conv_id", "formatted"
            )
        )
    ) == {
        None: f"[INST]\n[/INST]<s>assistant\n{'x' * 10**6}</s>",
        1: "[INST]user\norphan[/INST]",
        3: "[INST]user\nbetter[/INST]",
    }


def test_empty_input_produces_no_conversations(spark):
    assert (
        collect_rows(
            audit_conversations(format_conversations(create_messages_df(spark, [])))
        )
        == []
    )
