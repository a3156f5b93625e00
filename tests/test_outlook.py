"""Chargeback, alerts and forecasts on small made-up bills with answers worked out by hand."""

from __future__ import annotations

from datetime import date

from costlake.operators import treecost
from costlake.operators.hierarchy import walk
from costlake.operators.lines import parsed_cost_lines
from tests.builders import compartments, line, raw_lines


def bill(day: date, cost, **fields) -> dict:
    return line(ChargePeriodStart=f"{day}T10:00:00.000Z", EffectiveCost=str(cost), **fields)


def typed(spark, rows):
    return parsed_cost_lines(raw_lines(spark, rows))


def test_bills_cover_the_whole_invoice(spark):
    parents = {"ten": None, "a": "ten", "a1": "a", "b": "ten", "s": "ten"}
    names = {"a1": "shared", "s": "shared"}
    dim = compartments(
        spark,
        [{"compartment_ocid": c, "parent_compartment_ocid": p, "name": names.get(c, c)} for c, p in parents.items()],
    )
    day = date(2025, 1, 5)
    dollars = [bill(day, cost, oci_CompartmentId=c, BillingCurrency="USD") for c, cost in (("a1", 30), ("b", 10), ("s", 8), ("x", 4))]
    euros = [bill(day, cost, oci_CompartmentId=c, BillingCurrency="EUR") for c, cost in (("b", -5), (None, 2))]
    found = treecost.charge_back_shared_cost(typed(spark, dollars + euros), walk(dim, "ten", 5), dim, 5, "shared").collect()
    assert {(r.BillingCurrency, r.unit_ocid, r.own_cost, r.allocated_cost) for r in found} == {
        ("USD", "a", 30, 9.0), ("USD", "b", 10, 3.0), ("EUR", "b", -5, 0.0), ("EUR", None, 0, 2.0),
    }
