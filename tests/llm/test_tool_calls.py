import json

from tickflow.llm import tool_calls
from tickflow.llm.tool_calls import call_levels, format_tool_calls


def test_links_orders_and_checks_calls(spark):
    # Calls made up for the test.
    good = '{ "n": 2, "city" : "Köln \\"x\\"" }'
    calls = [
        (1, 5, "a", "find", good, None), (1, 3, "b", "find", '{"city":"x"}', ["a", "gone"]), (1, 1, "c", "find", '{"city":"x"}', ["b", "a"]),
        (1, 6, "d", "find", '{"n":1}', []), (1, 7, "e", "find", '{"city":1}', []), (1, 8, "f", "find", '{"city":"x","z":1}', []), (1, 9, "g", "find", "[1]", []),
        (1, 10, "h", "find", "{", []), (1, 11, "i", "other", "{}", []), (1, 12, "j", "find", '{"city":"x"}', ["k"]), (1, 13, "k", "find", '{"city":"x"}', ["j"]),
        (2, 1, "l", "find", '{"city":"x"}', []), (None, None, None, None, None, None),
    ]
    calls = spark.createDataFrame([(*c, "x") for c in calls], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>, level string")
    results = spark.createDataFrame([(1, i, f"r\n{i}") for i in "abcdefghijk"] + [(None, None, "lost")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("find", [("city", "string", True), ("n", "integer", False)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    got = {r.call_id: r for r in format_tool_calls(calls, results, tools).collect()}
    assert [got[i].level for i in "abc"] == [0, 1, 2]
    wrong, no_object = "wrong arguments", "arguments aren't an object"
    expected = dict(zip("abcdefghijkl", [None] * 3 + [wrong] * 3 + [no_object] * 2 + ["unknown tool", "circular", "circular", "no result"])) | {None: "no id"}
    assert {i: r.problem for i, r in got.items()} == expected
    whole = {"arguments": {"city": 'Köln "x"', "n": 2}, "id": "a", "name": "find", "result": "r\na"}
    assert got["a"].json == json.dumps(whole, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
    assert format_tool_calls(calls.limit(0), results.limit(0), tools.limit(0)).count() == 0


def test_conversations_may_use_the_same_ids(spark):
    # Calls made up for the test.
    calls = [(1, 1, "call_1", []), (1, 2, "call_2", ["call_1"]), (2, 1, "call_2", []), (2, 2, "call_1", ["call_2"]), (3, 1, "call_1", ["call_2"]), (None, 1, "call_1", [])]
    calls = spark.createDataFrame([(c, t, i, "now", "{}", n) for c, t, i, n in calls], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "call_1", "a"), (1, "call_2", "b"), (2, "call_1", "c"), (2, "call_2", "d"), (None, "call_1", "e")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("now", [])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    got = {(r.conv_id, r.call_id): (r.level, r.problem, json.loads(r.json)["result"]) for r in format_tool_calls(calls, results, tools).collect()}
    assert got == {
        (1, "call_1"): (0, None, "a"), (1, "call_2"): (1, None, "b"), (2, "call_2"): (0, None, "d"), (2, "call_1"): (1, None, "c"),
        (3, "call_1"): (0, "no result", None), (None, "call_1"): (0, None, "e"),
    }


def test_deep_chains_equal_plain_levels(spark):
    # Calls made up for the test: a long chain, needs across it, a circle behind it, repeated rows and needs.
    needs = {i: [i - 1] if i else [] for i in range(9)} | {20: [3, 8, 8], 21: [20, 0, 99], 30: [31, 2], 31: [30], 32: [30, 1]}
    levels = {}
    for _ in needs:
        levels |= {i: max((levels[j] + 1 for j in n if j in needs), default=0) for i, n in needs.items() if all(j in levels for j in n if j in needs)}
    rows = [(str(i), [str(j) for j in n]) for i, n in needs.items()]
    calls = spark.createDataFrame(rows + rows[:3], "call_id string, needs array<string>")
    assert sorted(map(tuple, call_levels(calls).collect())) == sorted((str(i), level) for i, level in levels.items())


def test_repeated_calls_and_several_results(spark):
    # Calls made up for the test.
    calls = spark.createDataFrame([(1, 1, "a", "now", "{}", []), (1, 1, "a", "now", "{}", [])], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "z"), (1, "a", "b"), (1, "a", None)], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("now", [])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    assert [json.loads(r.json)["result"] for r in format_tool_calls(calls, results, tools).collect()] == ["b", "b"]


def test_long_chains_take_few_rounds(spark, monkeypatch):
    # Calls made up for the test: a chain of 60, one call that needs two of them, and a chain behind that.
    stored = []
    monkeypatch.setattr(tool_calls, "frozen", lambda rows, job, store=tool_calls.frozen: stored.append(job) or store(rows, job))
    needs = {i: [i - 1] if i else [] for i in range(60)} | {60: [5, 59]} | {i: [i - 1] for i in range(61, 70)}
    calls = spark.createDataFrame(list(needs.items()), "call_id long, needs array<long>")
    assert {r.call_id: r.level for r in call_levels(calls).collect()} == {i: i for i in needs}
    assert len(stored) < 20
