"""Write selected outputs of a run without running their upstream stages."""

from __future__ import annotations

from functools import partial

from stayline.errors import InvalidInputError
from stayline.operators.actions import ACTION_COLUMNS
from stayline.operators.features import FEATURE_COLUMNS
from stayline.operators.grades import CONFIDENCE, with_grades
from stayline.operators.health import HEALTH_COLUMNS, score_profiles
from stayline.operators.profiles import PreviousTotals, customer_profiles
from stayline.operators.rfm import RFM_COLUMNS
from stayline.operators.value import VALUE_COLUMNS, with_expected_value
from stayline.plans.scoring import plan_actions
from stayline.plans.stages import Run
from stayline.sources.scratch import materialize

CUSTOMER_TABLES = {
    "rfm_base": RFM_COLUMNS,
    "features": FEATURE_COLUMNS,
    "health_scores": HEALTH_COLUMNS,
    "customer_value": VALUE_COLUMNS,
    "customer_actions": ACTION_COLUMNS,
}
TOTALS_TABLE = "customer_totals"


def write_customer_tables(
    run: Run, *names: str, keep_totals: bool = False, since: Run | None = None
) -> None:
    """Write the named customer tables directly from the raw feeds and the run's predictions.

    The rows match the staged pipeline's output but are unsorted. Each table is a projection of one
    wide table, so this prepares the inputs of a single downstream job without joins between them.

    With ``keep_totals``, per-customer totals are also saved. A later run can pass this run as
    ``since`` to update them incrementally with newly arrived rows; older rows must be unchanged.
    """
    feeds = run.feeds()
    settings = run.settings
    scorer = run.text_scorer()
    previous_totals = _load_previous_totals(run, since) if since else None
    save_totals = partial(run.save, TOTALS_TABLE) if keep_totals else None
    profiles = customer_profiles(
        feeds,
        run.reference_date,
        scorer,
        settings.sentiment,
        run.predictions(),
        previous_totals,
        save_totals,
    )
    if not keep_totals:
        profiles = materialize(profiles)
    customers = with_expected_value(score_profiles(profiles, settings), settings.value)
    if "customer_actions" in names:
        customers = plan_actions(customers, settings)
    elif "customer_value" in names:
        customers = with_grades(customers, CONFIDENCE, settings=settings)

    # rfm_base preserves the nulls and infinities that the feature table replaces with 0.
    sources = {name: profiles if name == "rfm_base" else customers for name in names}
    run.save_all({name: sources[name].select(*CUSTOMER_TABLES[name]) for name in names})


def _load_previous_totals(run: Run, previous_run: Run) -> PreviousTotals:
    """Load a previous run's totals, requiring compatible inputs, cutoffs and sentiment scoring."""

    def get_compatibility_key(context: Run) -> tuple:
        return (
            context.input_folder,
            context.dated_through,
            context.scorer,
            context.settings.sentiment,
        )

    cutoff = previous_run.received_before
    if (
        get_compatibility_key(previous_run) != get_compatibility_key(run)
        or cutoff is None
        or cutoff > (run.received_before or cutoff)
    ):
        raise InvalidInputError(
            f"The totals in {previous_run.store.folder} do not fit this run"
        )
    return PreviousTotals(previous_run.store.read(TOTALS_TABLE), cutoff)
