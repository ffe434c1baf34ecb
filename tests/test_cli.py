"""The command line runs a rebuild and reopens the warehouse it wrote."""

from __future__ import annotations

import os

from mobiflux.__main__ import main
from mobiflux.plans.warehouse import Warehouse


def test_rebuild_then_open(spark, sf_small, scratch, capsys):
    root = os.path.join(scratch, "wh")
    main(["rebuild", "--tables", sf_small, "--warehouse", root])
    out = capsys.readouterr().out
    assert "movement_weekra_probabilities" in out and "province_lookup" in out
    main(["open", "--warehouse", root])
    assert "movement_daily_probabilities" in capsys.readouterr().out
    assert Warehouse(spark, root).has_table("movement_prov")
