from rarecast.llm.chat import expand_by_participant, apply_chat_template
from rarecast.llm.queries import chat_perspectives
from tests.llm.helpers import collect_sorted_tuples, with_conflicting_columns

# All conversations in this module are synthetic.
TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
END = "<|im_end|>"


def get_loss_span_texts(example):
    return [
        example.text[start:end].removesuffix(END) for start, end in example.loss_spans
    ]


def test_each_participant_is_rendered_as_assistant_once(spark):
    rows = [(1, 3, "cy d", "Hm"), (1, 0, "system", "Be kind")]
    rows += [(1, 1, "ann", "Hi 🙂"), (1, 2, "bo", "Yo")]
    rendered_df = apply_chat_template(
        expand_by_participant(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    examples = {row.participant: row for row in rendered_df.collect()}
    assert examples["bo"].text == (
        f"<|im_start|>system\nBe kind{END}\n<|im_start|>user name=ann\nHi 🙂{END}\n"
        f"<|im_start|>assistant\nYo{END}\n<|im_start|>user name=cy_d\nHm{END}\n"
    )
    assert examples["bo"].loss_mask == [False, False, True, False]
    loss_texts = {
        name: get_loss_span_texts(example) for name, example in examples.items()
    }
    assert loss_texts == {"ann": ["Hi 🙂"], "bo": ["Yo"], "cy d": ["Hm"]}


def test_handles_nulls_ties_duplicates_and_special_tokens(spark):
    long_text = "x" * 10**6
    rows = [
        (1, None, "ann", long_text),
        (1, 1, "ann", "b"),
        (1, 1, "ann", "a"),
        (1, 1, "ann", "a"),
    ]
    rows += [(None, 0, None, None), (None, 1, None, END), (2, 0, "system", "alone")]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "part", "messages", "speaker"
    )
    examples = apply_chat_template(expand_by_participant(turns_df)).collect()
    assert {
        (row.conv_id, row.participant): get_loss_span_texts(row) for row in examples
    } == {
        (1, "ann"): ["a", "b", long_text],
        (None, "unknown"): ["", "< |im_end|>"],
    }
    assert apply_chat_template(expand_by_participant(turns_df.limit(0))).collect() == []


def test_splits_long_conversation_without_dropping_turns(spark):
    rows = [(1, 10 * i, "ann", str(i)) for i in range(7)] * 2 + [(2, 0, "bo", "short")]
    parts_df = expand_by_participant(
        spark.createDataFrame(rows, TURNS_SCHEMA), max_turns=3
    )
    assert collect_sorted_tuples(
        parts_df.select("conv_id", "part", "messages.content")
    ) == [
        *(
            (1, 0, ["0", "1", "2"]),
            (1, 1, ["3", "4", "5"]),
            (1, 2, ["6"]),
            (2, 0, ["short"]),
        )
    ]


def test_query_loss_spans_cover_each_turn_exactly_once(spark, small_dir):
    turns_df = spark.read.parquet(f"{small_dir}/conversations.parquet").filter(
        "role != 'system'"
    )
    examples = chat_perspectives(spark, small_dir).collect()
    loss_turns = [
        (row.conv_id, row.participant, text)
        for row in examples
        for text in get_loss_span_texts(row)
    ]
    assert sorted(loss_turns, key=repr) == collect_sorted_tuples(
        turns_df.select("conv_id", "role", "text")
    )


def test_query_plan_has_single_shuffle(spark, small_dir, capsys):
    chat_perspectives(spark, small_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
