"""draftlens: season analytics for draft-style fantasy football leagues on Spark.

The library turns landed JSON payloads and league tables into reports:
ownership history, transfer and waiver success, weekly and season rankings,
best possible lineups, draft reviews and the tables behind league charts.
Every report is a lazy DataFrame plan over many leagues at once.

Layout:

* ``sources``   reading tables and payloads, validating, unpacking, writing.
* ``functions`` column expressions (ratios, rounding, flags, labels).
* ``operators`` reusable DataFrame operators (average rank, grouping sets,
  statistics, histograms, quota top-k, dense grids, runs, pivots).
* ``plans``     the reports, composed from the operators.
* ``streaming`` incremental versions of the squad, transfer and live-score jobs.
"""

from draftlens.session import league_session, shared_dir, run_dir
from draftlens.sources.tables import LeagueData

__all__ = ["league_session", "shared_dir", "run_dir", "LeagueData"]


def definition_sql(name: str) -> str:
    """The DuckDB SQL that states what the report ``name`` returns.

    Reports with an exact definition ship it as ``{name}.sql`` beside their
    code; the tests run it over the same tables and compare.
    """
    from pathlib import Path

    here = Path(__file__).parent
    for path in sorted(here.glob(f"*/{name}.sql")):
        return path.read_text()
    raise KeyError(name)


def definition_sql_names() -> list[str]:
    from pathlib import Path

    return sorted(p.stem for p in Path(__file__).parent.glob("*/*.sql"))
