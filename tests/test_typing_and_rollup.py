"""Typing of raw fields and the rules of the daily rollup, on small lines built here."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from costlake.operators import lines as line_ops
from costlake.operators import rollup as rollup_ops
from costlake.operators.audit import reconcile_totals
from tests.builders import compartments, line, raw_lines


def _typed(spark, rows):
    return line_ops.parsed_cost_lines(raw_lines(spark, rows))


def test_numbers_parse_strictly(spark):
    texts = [" 1E-3 ", "abc", "1,000.00", "+1.5", ".5", "5.", "12.5.1", "N/A", "٣", "\t-2\t", "", None]
    got = [r.EffectiveCost for r in _typed(spark, [line(EffectiveCost=t) for t in texts]).orderBy("_line").collect()]
    want = [Decimal("0.001"), None, None, Decimal("1.5"), Decimal("0.5"), Decimal("5"), None, None, None,
            Decimal("-2"), None, None]
    assert got == want


def test_billing_timestamps_need_the_export_format(spark):
    texts = ["2025-01-05T13:00:00.000Z", "2025-01-05T13:00:00.5Z", "2025-13-05T13:00:00.000Z", " 2025-02-01T00:00:00.000Z "]
    got = [r.BillingPeriodStart for r in _typed(spark, [line(BillingPeriodStart=t) for t in texts]).orderBy("_line").collect()]
    assert got == [datetime(2025, 1, 5, 13), None, None, datetime(2025, 2, 1)]


def test_fields_are_trimmed_and_blank_is_null(spark):
    row = _typed(spark, [line(Region=" \teu-1 \t", ResourceId="   ", Tags='  {"a": " b "}  ')]).first()
    assert row.Region == "eu-1" and row.ResourceId is None and row.Tags == '{"a": " b "}'


def test_only_spaces_and_tabs_at_the_ends_are_trimmed(spark):
    texts = ["a\tb", " a\tb ", "\t a \t", " \t ", "\na ", "\u00a0a", " a", "a\t"]
    got = [r.Region for r in _typed(spark, [line(Region=t) for t in texts]).orderBy("_line").collect()]
    assert got == ["a\tb", "a\tb", "a", None, "\na", "\u00a0a", "a", "a"]


def test_charge_days_take_the_text_prefix(spark):
    rows = [line(ChargePeriodStart="2025-01-05T23:00-08:00", ChargePeriodEnd="2025-01-06T00:00-08:00"),
            line(ChargePeriodStart=None, ChargePeriodEnd="  ")]
    got = [(r.COST_DAY, r.COST_END_DAY) for r in rollup_ops.charge_days(raw_lines(spark, rows)).orderBy("line_no").collect()]
    assert got == [(date(2025, 1, 5), date(2025, 1, 6)), (None, None)]


def test_bad_day_prefix_is_an_error(spark):
    with pytest.raises(Exception):
        rollup_ops.charge_days(raw_lines(spark, [line(ChargePeriodStart="2025-13-01T00:00")])).collect()


def test_tag_cap_keeps_whole_characters(spark):
    straddle = "a" * 3999 + "é" + "zz"  # the two-byte character would end at byte 4001
    long_same = "b" * 4000 + "x"
    long_other = "b" * 4000 + "y"
    rows = [line(Tags=straddle), line(Tags=long_same), line(Tags=long_other), line(Tags="  "), line(Tags="short")]
    got = {r.line_no: (r.TAGS, r.tag_bytes) for r in rollup_ops.capped_tags(raw_lines(spark, rows)).collect()}
    assert got[1] == ("a" * 3999, 4003)
    assert got[2][0] == got[3][0] == "b" * 4000
    assert 4 not in got and got[5] == ("short", 5)


def _daily(spark, rows, dims=None):
    dims = dims if dims is not None else compartments(spark, [{"compartment_ocid": "c1", "hierarchy_path": "R / A"}])
    return rollup_ops.daily_cost(_typed(spark, rows), dims, 10)


def test_rollup_groups_nulls_and_zero_fills(spark):
    rows = [
        line(oci_CompartmentId="c1", EffectiveCost=None, BilledCost=None, ListCost=None, UsageQuantity=None,
             oci_AttributedCost=None),
        line(oci_CompartmentId="c1", ServiceName=None, EffectiveCost="-3"),
        line(oci_CompartmentId="c1", ServiceName=None, EffectiveCost="1"),
    ]
    got = {r.SERVICENAME: r for r in _daily(spark, rows).collect()}
    assert got["COMPUTE"].DAILY_EFFECTIVECOST == 0 and got["COMPUTE"].DAILY_USAGE == 0
    assert got[None].DAILY_EFFECTIVECOST == Decimal("-2")
    assert got[None].COMPARTMENTPATH == "R / A"


def test_end_day_splits_a_day_and_units_add_up(spark):
    rows = [
        line(ChargePeriodStart="2025-01-05T22:00:00.000Z", ChargePeriodEnd="2025-01-05T23:00:00.000Z", UsageUnit="GB"),
        line(ChargePeriodStart="2025-01-05T23:00:00.000Z", ChargePeriodEnd="2025-01-06T00:00:00.000Z", UsageUnit="GB"),
        line(ChargePeriodStart="2025-01-05T21:00:00.000Z", ChargePeriodEnd="2025-01-05T22:00:00.000Z", UsageUnit="Hours"),
    ]
    got = sorted((r.COST_END_DAY, r.DAILY_USAGE) for r in _daily(spark, rows).collect())
    assert got == [(date(2025, 1, 5), Decimal("8")), (date(2025, 1, 6), Decimal("4"))]


def test_duplicate_dimension_keys_do_not_multiply_rows(spark):
    dims = compartments(spark, [
        {"compartment_ocid": "c1", "hierarchy_path": "R / A", "lifecycle_state": "DELETED"},
        {"compartment_ocid": "c1", "hierarchy_path": "R / B"},
        {"compartment_ocid": "c1", "hierarchy_path": None},
    ])
    got = _daily(spark, [line(oci_CompartmentId="c1"), line(oci_CompartmentId="zz")], dims).collect()
    assert sorted((r.OCI_COMPARTMENTID, r.COMPARTMENTPATH, r.DAILY_EFFECTIVECOST) for r in got) == [
        ("c1", "R / B", Decimal("1.5")), ("zz", None, Decimal("1.5"))
    ]


def test_reconcile_on_empty_and_all_null_input(spark):
    empty = _typed(spark, [])
    daily = rollup_ops.daily_cost(empty, compartments(spark, []), 0)
    assert {r.source: r.total_effective_cost for r in reconcile_totals(empty, daily).collect()} == {
        "RAW_TABLE": None, "MV": None
    }
    nulls = _typed(spark, [line(EffectiveCost=None)])
    daily = rollup_ops.daily_cost(nulls, compartments(spark, []), 0)
    assert {r.source: r.total_effective_cost for r in reconcile_totals(nulls, daily).collect()} == {
        "RAW_TABLE": None, "MV": Decimal("0.00")
    }


def test_rejects_and_reject_limit(spark):
    rows = [line(ChargeDescription="x" * 4001), line(Tags="t" * 32767), line(Tags=" " + "t" * 32768),
            line(ChargeDescription="d" * 4000 + "   ")]
    raw = raw_lines(spark, rows)
    got = {r.line_no: (r.first_long_field, r.field_bytes) for r in line_ops.rejected_cost_lines(raw).collect()}
    assert got == {1: ("ChargeDescription", 4001), 3: ("Tags", 32768)}
    assert [tuple(r) for r in line_ops.reject_limit_failures(raw, 2).collect()] == [("f.csv.gz", 2, False)]
    assert [tuple(r) for r in line_ops.reject_limit_failures(raw, 1).collect()] == [("f.csv.gz", 2, True)]
