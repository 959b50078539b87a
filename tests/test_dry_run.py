from __future__ import annotations

from types import SimpleNamespace

from carryover.audits.reconciliation import existing_people_changes
from tests.support.compare import collect_sorted_tuples
from tests.support.metrics import track_shuffle_read_rows


def test_change_preview_does_not_shuffle_rows_of_new_people(cramped):
    select_exprs = (
        "id AS idpessoa",
        "id AS idlogin",
        "id AS idcli",
        "1 AS bfree",
        "2D AS limdeb",
    )
    df = cramped.range(1, 5_001).selectExpr(*select_exprs)
    target = {
        "pessoa": df.filter("idpessoa IN (1, 3)"),
        "cli": df.filter("idpessoa = 1"),
    }
    migration = SimpleNamespace(
        target=target, together=lambda *steps: [df] * len(steps)
    )
    with track_shuffle_read_rows(cramped) as shuffle_rows:
        changes = collect_sorted_tuples(
            existing_people_changes(migration), "idpessoa", "n_inserted", "n_updated"
        )
    assert changes == [(1, 1, 0)] * 6 + [(3, 1, 0)] * 7
    assert sum(shuffle_rows) < 100
