import json

from pyspark.sql import functions as F

from postal_spark.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, call_id string, name string, arguments string, step string"
TOOLS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "sum": {"values": ("array", True), "exact": ("boolean", False)}}


def _format(spark, rows):
    return chat.format_messages(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), TOOLS).collect()


def test_results_follow_their_calls(spark):
    # Made-up conversations.
    rows = [
        (1, 0, "user", "find é \"x\"\n", None, None, None),
        (1, 2, "tool", "early result", "a", None, None),
        (1, 3, "assistant", None, "a", "search", '{"query": "é", "limit": 3}'),
        (1, 4, "tool", "no such call", "zz", None, None),
        (1, 5, "assistant", "both", "b", "sum", '{"values":[1,2.5],"exact":true}'),
        (2, 1, "tool", "same id elsewhere", "b", None, None),
        (2, 2, "tool", None, None, None, None),
        (None, None, None, None, None, None, None),
    ]
    got = _format(spark, rows)
    assert len(got) == len(rows)
    first = sorted((r for r in got if r["conv_id"] == 1), key=lambda r: (r["step"], r["part"]))
    assert [(r["turn"], r["status"]) for r in first] == [(0, "text"), (3, "ok"), (2, "ok"), (4, "orphan"), (5, "unanswered")]
    assert {r["status"] for r in got if r["conv_id"] == 2} == {"orphan"}
    want = {"arguments": {"limit": 3, "query": "é"}, "call_id": "a", "name": "search", "role": "assistant"}
    assert first[1]["json"] == json.dumps(want, ensure_ascii=False, separators=(",", ":"))
    for r in got:
        assert json.dumps(json.loads(r["json"]), ensure_ascii=False, separators=(",", ":"), sort_keys=True) == r["json"]


def test_arguments_are_checked(spark):
    cases = {
        '{"query":"a"}': [],
        '{"limit":2}': ["missing query"],
        '{"query":1,"limit":"2","more":null}': ["limit is not integer", "query is not string", "unknown parameter more"],
        '{"query":': ["arguments are not a JSON object"],
        "[1]": ["arguments are not a JSON object"],
        '{"query":"a","query":"b"}': ["arguments are not a JSON object"],
        None: ["arguments are not a JSON object"],
    }
    rows = [(1, i, "assistant", None, str(i), "search", a) for i, a in enumerate(cases)] + [(1, 90, "assistant", None, "z", "other", "{}")]
    got = {r["turn"]: json.loads(r["json"]).get("errors", []) for r in _format(spark, rows)}
    assert [got[i] for i in range(len(cases))] == list(cases.values()) and got[90] == ["unknown tool"]


def test_arguments_that_do_not_parse_stay_as_text(spark):
    # Made-up calls, cut off or malformed on purpose.
    broken = ['{"query": "caf\u00e9 \\"', '{"query":"a","query":"b"}', "", "plain\ntext"]
    rows = [(1, i, "assistant", None, str(i), "search", a) for i, a in enumerate(broken)]
    rows += [(1, 10, "assistant", None, "x", None, '{"query":'), (1, 11, "assistant", None, "y", "search", "null"), (1, 12, "assistant", None, "z", "search", None)]
    got = {r["turn"]: json.loads(r["json"]) for r in _format(spark, rows)}
    assert [got[i].get("raw_arguments") for i in range(len(broken))] == broken
    assert not any("arguments" in got[i] for i in range(len(broken)))
    assert got[10]["raw_arguments"] == '{"query":'
    assert "raw_arguments" not in got[11] and "raw_arguments" not in got[12]


def test_text_after_the_arguments_makes_them_invalid(spark):
    # Made-up calls with something behind a complete value.
    trailing = ['{"query":"a"} x', '{"query":"a"}{"query":"b"}', '{"query":"a"},1', '{"query":"a"}],[1', "{'query':'a'}", "NaN"]
    rows = [(1, i, "assistant", None, str(i), "search", a) for i, a in enumerate(trailing)]
    rows.append((1, 50, "assistant", None, "z", "search", ' {"query":"a"}\n'))
    got = {r["turn"]: (r["status"], json.loads(r["json"])) for r in _format(spark, rows)}
    assert [got[i][1]["raw_arguments"] for i in range(len(trailing))] == trailing
    assert {got[i][0] for i in range(len(trailing))} == {"invalid"}
    assert got[50][0] == "unanswered" and got[50][1]["arguments"] == {"query": "a"}


def test_very_long_arguments_are_parsed(spark):
    length = 21_000_000
    row = spark.createDataFrame([(1, 1, "assistant", None, "a", "search", None, "x")], SCHEMA)
    query = F.concat(F.lit('{"query":"'), F.repeat(F.lit("a"), F.lit(length)), F.lit('"}'))
    got = chat.format_messages(row.withColumn("arguments", query), TOOLS)
    status, size, start = got.select("status", F.length("json"), F.left("json", F.lit(23))).first()
    assert status == "unanswered" and size > length and start == '{"arguments":{"query":"'


def test_repeated_rows_stay_and_share_the_earliest_call(spark):
    call = (1, 3, "assistant", None, "a", "search", '{"query":"q"}')
    rows = [call, call, (1, 9, "assistant", None, "a", "search", "{}"), (1, 1, "tool", "r", "a", None, None)]
    got = _format(spark, rows)
    assert sorted((r["turn"], r["step"], r["status"]) for r in got) == [(1, 3, "ok"), (3, 3, "ok"), (3, 3, "ok"), (9, 9, "invalid")]
    assert _format(spark, []) == []


def test_canonical_json(spark):
    df = spark.createDataFrame([('{"b": [1, {"z":null, "a": "\\u00e9"}],\n "a": 1.50}',), ("{oops",), (None,)], "j string")
    got = [r[0] for r in df.select(chat.canonical_json(df.j)).collect()]
    assert got[0].startswith('{"a":1.5') and got[0].endswith('"b":[1,{"a":"é","z":null}]}') and got[1:] == [None, None]
