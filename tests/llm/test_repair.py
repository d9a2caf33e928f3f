"""Tests for conversation repair, using synthetic, deliberately malformed conversations."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import batched, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.llm import queries
from fleetwake.llm.edit_plans import EditCosts, EditPlanner
from fleetwake.llm.repair import repair_conversations
from tests.llm.support import generate_text, sha256, turns
from tests.support import collect_sorted_rows

AUDIT_TRANSLATION = str.maketrans("UAua", "RRII")
ROLES = {"u": "user", "a": "assistant"}
SYMBOLS = st.tuples(st.sampled_from("sua?"), st.sampled_from("---bdt"))


def is_valid(role_codes: str) -> bool:
    return re.fullmatch("(s?(ua)+)?", role_codes) is not None


def reference_min_cost_repair(
    symbols: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Return the cost, audit string and edit script of the cheapest repair, trying every edit at every row."""

    @cache
    def solve(row: int, prev_role: str, n_inserted: int) -> tuple[float, str, str]:
        candidates = [
            (
                (0, "", "")
                if row == len(symbols) and prev_role in ("", "a")
                else (float("inf"), "", "")
            )
        ]
        expected_role = "a" if prev_role == "u" else "u"
        transitions = [
            (expected_role, costs.insert, row, expected_role, n_inserted + 1)
        ] * (n_inserted < 3)
        if row < len(symbols):
            (role, defect), next_row = symbols[row], row + 1
            transitions.append(("D", costs.delete, next_row, prev_role, 0))
            if defect not in "bd":
                penalty = costs.truncated * (defect == "t")
                transitions.append(
                    (
                        expected_role.upper(),
                        costs.rerole + penalty,
                        next_row,
                        expected_role,
                        0,
                    )
                )
                transitions += [("K", penalty, next_row, role, 0)] * (
                    role == expected_role or prev_role + role == "s"
                )
        for edit, cost, *next_state in transitions:
            remaining_cost, audit, script = solve(*next_state)
            candidates.append(
                (
                    cost + remaining_cost,
                    edit.translate(AUDIT_TRANSLATION) + audit,
                    edit + script,
                )
            )
        return min(candidates)

    for row in reversed(range(len(symbols))):
        solve(row, "", 0)
    return solve(0, "", 0)


def brute_force_repairs(rows: list[tuple]) -> tuple[dict[int, tuple], list[tuple]]:
    """Return the expected report for each conversation and all repaired turns."""
    conversations = defaultdict(list)
    reports = {}
    repaired_turns = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        messages, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        defects = ""
        for index, (role, text) in enumerate(messages):
            stripped = text.encode().strip()
            defects += (
                "b"
                if not stripped
                else (
                    "d"
                    if (role, text) in messages[:index]
                    else "-" if stripped[-1] in b".!?" else "t"
                )
            )
        role_codes = [role[:1] or "?" for role, _ in messages]
        cost, audit, script = reference_min_cost_repair(list(zip(role_codes, defects)))
        repaired, message_iter = [], iter(messages)
        for edit in script:
            role, text = (None, "") if edit.islower() else next(message_iter)
            repaired += [
                (ROLES.get(edit.lower(), role), text, edit.translate(AUDIT_TRANSLATION))
            ] * (edit != "D")
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(role_codes)
        )
        checksum = sha256("\n".join(f"{role}:{text}" for role, text, _ in repaired))
        reports[conv_id] = (
            gaps,
            *map(defects.count, "bdt"),
            illegal_transitions,
            cost,
            audit,
            checksum,
        )
        repaired_turns += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(repaired)
        ]
    return reports, repaired_turns


def plan(
    planner: EditPlanner, symbols: list[tuple[str, str]], section_turns: int = 2**20
) -> tuple[int, str]:
    sections = [
        tuple(map("".join, zip(*section)))
        for section in batched(symbols, section_turns)
    ]
    cost, scripts = planner.plan(sections or [("", "")])
    return cost, "".join(scripts)


@given(
    st.lists(st.tuples(SYMBOLS, st.sampled_from([1, 1, 1, 2, 3, 7, 21])), max_size=7),
    st.sampled_from(
        [
            EditCosts(),
            EditCosts(),
            EditCosts(9, 9, 1, 0),
            EditCosts(1, 0, 5, 2),
            EditCosts(0, 2, 2, 7),
        ]
    ),
)
@settings(deadline=None, database=None, max_examples=300)
def test_run_length_plans_match_row_by_row_reference(runs, costs):
    symbols = [symbol for symbol, length in runs for _ in range(length)]
    cost, _, script = reference_min_cost_repair(symbols, costs)
    assert (
        plan(EditPlanner(costs), symbols)
        == plan(EditPlanner(costs), symbols, 5)
        == (cost, script)
    )


def test_plan_matches_exhaustive_search_for_short_conversations():
    edit_costs = {"K": 0, "D": 4, "U": 3, "A": 3, "u": 3, "a": 3}
    planner = EditPlanner()
    scripts = [
        "".join(edits)
        for length in range(6)
        for edits in product(edit_costs, repeat=length)
    ]
    for role_codes in (
        "".join(roles)
        for length in range(4)
        for roles in product("sua?", repeat=length)
    ):
        valid_repairs = []
        for script in (
            script
            for script in scripts
            if sum(map(str.isupper, script)) == len(role_codes)
        ):
            role_iter = iter(role_codes)
            repaired_roles = (
                (
                    edit
                    if edit.islower()
                    else {"K": next(role_iter), "D": ""}.get(edit, edit)
                )
                for edit in script
            )
            if is_valid("".join(repaired_roles).lower()):
                valid_repairs.append(
                    (
                        sum(map(edit_costs.get, script)),
                        script.translate(AUDIT_TRANSLATION),
                    )
                )
        cost, script = plan(planner, [(role, "-") for role in role_codes])
        assert (cost, script.translate(AUDIT_TRANSLATION)) == min(valid_repairs)


def test_million_row_run_is_planned_in_few_steps():
    planner = EditPlanner()
    assert plan(planner, [("u", "-")] * 1_000_001) == (1_500_003, "Ka" + "KA" * 500_000)
    assert len(planner._advanced) + len(planner._unrolled) < 200


@pytest.mark.parametrize("section_turns", [1024, 4])
def test_reports_and_repaired_turns_match_brute_force_for_edge_cases(
    spark, monkeypatch, section_turns
):
    rng = random.Random(0)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "agent",
        "User",
        "tool",
        "",
        None,
        "\n",
    ]
    texts = [
        None,
        "",
        " \t\v\n",
        "\xa0",
        "Yes.",
        "Yes.",
        "No! \r\n",
        "Why?",
        "cut of",
        "a.\xa0",
        ".",
        "é",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, n, n, n, 2 * n, -1]),
            rng.choice(roles),
            rng.choice([*texts, *[f"{n}."] * 9]),
        )
        for conv_id in [None, *range(80)]
        for n in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 60]))
    ]
    rows += [
        (100, 0, "user", f"{generate_text(1, 100_000)}."),
        *[(101, None, "user", "Again?")] * 30,
        (102, 1, "user", " "),
    ]
    rows += [(100, n, "assistant", "Quite." * 9000 * (n % 3)) for n in range(1, 9)]
    expected_reports, expected_turns = brute_force_repairs(rows)

    repairs = repair_conversations(
        turns(spark, rows, True), section_turns=section_turns
    )
    assert set(collect_sorted_rows(repairs.turns())) == set(
        expected_turns
    ) and repairs.turns().count() == len(expected_turns)
    monkeypatch.setattr(queries, "repair_conversations", lambda _: repairs)
    report_rows = collect_sorted_rows(
        queries.describe_repairs(
            turns(spark, rows), turns(spark, [(1,), (200,), (200,)])
        )
    )
    assert {row[0]: row[1:] for row in report_rows} == expected_reports | {
        200: (0, 0, 0, 0, 0, 0, "", sha256(""))
    }
    assert len(report_rows) == len(expected_reports) + 1


def test_gap_count_is_null_on_overflow(spark):
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    assert collect_sorted_rows(
        queries.describe_repairs(turns(spark, rows)).select("gaps", "audit")
    ) == [(None, "KK")]


def test_empty_input_returns_no_rows_and_zero_insert_cost_is_rejected(spark):
    assert queries.describe_repairs(turns(spark, [])).collect() == []
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
