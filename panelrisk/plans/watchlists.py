"""Ranked institution watchlists for analysts and general readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from panelrisk.functions.formatting import (
    dollar_thousands,
    fixed_point,
    or_missing,
    signed_percent,
)
from panelrisk.functions.scores import RISK_BANDS, rounded_sort_key, risk_band
from panelrisk.functions.sql import array_of, columns, with_sql_columns
from panelrisk.models.explanation import (
    TOP_DRIVERS,
    FeatureCatalog,
    with_attributions,
    with_drivers,
)
from panelrisk.models.trees import Ensemble
from panelrisk.operators.cohorts import AS_OF
from panelrisk.operators.ordering import with_row_number, top_rows
from panelrisk.plans.study import LABEL, MATRIX_KEYS
from panelrisk.storage import materialize

OUTCOME = "actual_closed_by_2024"
TOP_TABLE_ROWS = 50
NAME_WIDTH = 55

# Features shown alongside the score in each type of watchlist, keyed by output column name.
ANALYST_CONTEXT = {
    "operating_margin": "operating_margin__last",
    "endowment_per_student": "endowment_per_student",
    "total_enrollment": "total_enrollment__last",
    "enrollment_3yr_pct": "total_enrollment__pct3",
}
READER_CONTEXT = {
    "operating_margin": "operating_margin__last",
    "revenue_3y_pct": "f2d16__pct3",
    "enrollment_3y_pct": "total_enrollment__pct3",
    "tuition_dependence": "tuition_dependence",
    "endowment_per_student": "endowment_per_student",
}


def to_evaluation_cases(
    scored: DataFrame, score: str, *passthrough_columns: str
) -> DataFrame:
    """Project labeled matrix rows to the schema used for calibration and evaluation."""
    return scored.select(
        *passthrough_columns, *columns(score=score, outcome=f"{LABEL} = 1")
    )


def build_explained_watchlists(
    scored: DataFrame,
    ensemble: Ensemble,
    catalog: FeatureCatalog,
    names: DataFrame,
    tie_decimals: int | None = None,
) -> DataFrame:
    """Build one watchlist per as-of year, ranked by ``risk_score``, with risk drivers and names.

    ``scored`` must also have ``raw_score``; ``names`` must have ``unitid, instnm, stabbr``.
    Calibration produces many ties, which are broken by ascending ``unitid``. If ``tie_decimals``
    is set, near-equal scores are also treated as ties.
    """
    drivers = {
        f"driver_{n + 1}": f"get(drivers, {n}).wording" for n in range(TOP_DRIVERS)
    }
    display_columns = {**drivers, **ANALYST_CONTEXT, OUTCOME: f"{LABEL} = 1"}
    # Attribution costs far more than a shuffle, and one input partition can hold a whole cohort.
    repartitioned = scored.repartition(
        scored.sparkSession.sparkContext.defaultParallelism, *MATRIX_KEYS
    )
    # Materialize because ranking samples its input, which would recompute the costly attributions.
    entries = materialize(
        with_drivers(with_attributions(repartitioned, ensemble), catalog).select(
            *MATRIX_KEYS, "raw_score", "risk_score", *columns(**display_columns)
        )
    )
    with_names = entries.join(
        names.selectExpr("unitid", "instnm", "stabbr AS state"), "unitid", "left"
    )
    sort_key = (
        "risk_score"
        if tie_decimals is None
        else rounded_sort_key("risk_score", tie_decimals)
    )
    return with_row_number(
        with_names, [AS_OF], [expr(sort_key).desc(), "unitid"], "risk_rank"
    ).select(
        AS_OF,
        "risk_rank",
        "unitid",
        "instnm",
        "state",
        "raw_score",
        "risk_score",
        *display_columns,
    )


def _build_reader_entries(scored: DataFrame, names: DataFrame) -> DataFrame:
    display_columns = {
        "risk_band": risk_band("risk_score"),
        OUTCOME: f"{LABEL} = 1",
        **READER_CONTEXT,
    }
    with_names = scored.join(
        names.select("unitid", "instnm", "stabbr"), "unitid", "left"
    )
    return with_names.select(
        "unitid", "instnm", "stabbr", "risk_score", *columns(**display_columns)
    )


def build_banded_watchlist(scored: DataFrame, names: DataFrame) -> DataFrame:
    """Build the reader watchlist for one labeled cohort with a ``risk_score`` from any source."""
    entries = _build_reader_entries(scored, names)
    sort_keys = [desc("risk_score"), "unitid"]
    return with_row_number(entries, [], sort_keys, "risk_rank").select(
        "risk_rank", *entries.columns
    )


def build_top_banded_watchlist(scored: DataFrame, names: DataFrame) -> DataFrame:
    """Return the first ``TOP_TABLE_ROWS`` of ``build_banded_watchlist`` without a full ranking."""
    sort_keys = [desc("risk_score"), "unitid"]
    return top_rows(
        _build_reader_entries(scored, names), sort_keys, TOP_TABLE_ROWS, "risk_rank"
    )


def rank_movers(watchlists: DataFrame) -> DataFrame:
    """Rank institutions on two consecutive watchlists by year-over-year movement.

    Rows are ranked within the later year by absolute band change, then absolute rank change.
    """
    banded = with_sql_columns(watchlists, risk_band=risk_band("score"))
    previous = banded.select(
        "unitid",
        *columns(
            **{AS_OF: f"try_add({AS_OF}, 1)"},
            previous_score="score",
            previous_rank="risk_rank",
            previous_band="risk_band",
        ),
    )
    bands = array_of(RISK_BANDS)
    current_band_index, previous_band_index = (
        f"array_position({bands}, {name})" for name in ("risk_band", "previous_band")
    )
    changes = with_sql_columns(
        banded.join(previous, list(MATRIX_KEYS)),
        rank_change="previous_rank - risk_rank",
        band_change=f"int({current_band_index} - {previous_band_index})",
    )
    sort_keys = [F.abs("band_change").desc(), F.abs("rank_change").desc(), "unitid"]
    return with_row_number(changes, [AS_OF], sort_keys, "mover_rank").select(
        *(AS_OF, "mover_rank", "unitid", "instnm", "stabbr", "previous_score", "score"),
        *(
            "previous_rank",
            "risk_rank",
            "rank_change",
            "previous_band",
            "risk_band",
            "band_change",
        ),
    )


def format_top_table(watchlist: DataFrame) -> DataFrame:
    """Format the highest-risk rows of a banded watchlist as text for non-technical readers."""
    return watchlist.filter(f"risk_rank <= {TOP_TABLE_ROWS}").select(
        "risk_rank",
        "unitid",
        *columns(
            instnm=or_missing(f"left(instnm, {NAME_WIDTH})", "(name missing)"),
            state=or_missing("stabbr"),
            risk_score=fixed_point("risk_score", 3),
            op_margin=signed_percent("operating_margin"),
            rev_3y=signed_percent("revenue_3y_pct"),
            enroll_3y=signed_percent("enrollment_3y_pct"),
            tuition_dep=signed_percent("tuition_dependence"),
            endow_per_stu=dollar_thousands("endowment_per_student"),
            actually_closed=f"if({OUTCOME}, 'YES', 'no')",
        ),
    )
