"""Each operator, applied to the crash tables, agrees with its plain-SQL statement."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_folder, duck_for
from crashlens.plans import operator_uses as U

NAMES = sorted(n[: -len("_from_folder")] for n in dir(U) if n.endswith("_from_folder"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    path = data_folder(folder)
    query = getattr(U, f"{name}_from_folder")
    sql = getattr(U, f"{name.upper()}_SQL")
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())
