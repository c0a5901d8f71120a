"""Run a job from the command line: ``python -m foldwright JOB INPUT OUTPUT``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from foldwright.plans.baskets import evaluation as basket_evaluation
from foldwright.plans.baskets import inputs as basket_inputs
from foldwright.plans.baskets import jobs as basket_jobs
from foldwright.plans.baskets import lists as basket_lists
from foldwright.plans.baskets import storage as basket_storage
from foldwright.plans.baskets import stored_model as basket_stored_model
from foldwright.plans.baskets import upkeep as basket_upkeep
from foldwright.plans.listings import jobs as listing_jobs
from foldwright.plans.listings import scores as listing_scores
from foldwright.plans.listings import stored_model as listing_stored_model
from foldwright.plans.parcels import jobs as parcel_jobs
from foldwright.plans.parcels import scores as parcel_scores
from foldwright.plans.parcels import stored_model as parcel_stored_model
from foldwright.plans.questions import inputs as question_inputs
from foldwright.plans.questions import scores as question_scores
from foldwright.plans.questions import training as question_training
from foldwright.runtime.runs import Run
from foldwright.runtime.session import build_session
from foldwright.sources.csv_files import write_csv
from foldwright.streaming import baskets as basket_streams
from foldwright.streaming import listings as listing_streams
from foldwright.streaming import questions as question_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    "basket-check": basket_inputs.split_check,
    "basket-history": basket_upkeep.history_merge,
    "basket-store": basket_storage.storage_job,
    "basket-reorder": basket_jobs.reorder_job,
    "basket-train": basket_stored_model.training_job,
    "basket-score": basket_stored_model.scoring_job,
    "basket-wide-reorder": basket_jobs.wide_reorder_job,
    "basket-learned-best-f1": basket_jobs.learned_best_f1_job,
    "basket-blended-best-f1": basket_jobs.blended_best_f1_job,
    "basket-holdout": basket_jobs.holdout_scores,
    "basket-curve": basket_jobs.training_curve,
    "basket-threshold": basket_lists.threshold_job,
    "basket-threshold-sweep": basket_evaluation.threshold_sweep,
    "basket-best-f1": basket_lists.best_f1_job,
    "basket-ensemble": basket_lists.ensemble_job,
    "basket-importance": basket_jobs.feature_importance,
    "question-records": question_inputs.locate_pairs,
    "question-vectors": question_inputs.load_vector_file,
    "question-duplicates": question_training.duplicate_job,
    "question-cleaning-choice": question_training.cleaning_choice_job,
    "question-ensemble": question_scores.ensemble_job,
    "listing-curve": listing_jobs.training_curve,
    "listing-interest": listing_jobs.interest_job,
    "listing-train": listing_stored_model.training_job,
    "listing-score": listing_stored_model.scoring_job,
    "listing-stack": listing_jobs.stack_job,
    "listing-matrices": listing_jobs.matrix_export,
    "listing-audit": listing_scores.score_audit,
    "listing-ensemble": listing_scores.ensemble_job,
    "listing-agreement": listing_scores.agreement_job,
    "listing-members": listing_scores.member_selection_job,
    "parcel-train": parcel_stored_model.training_job,
    "parcel-score": parcel_stored_model.scoring_job,
    "parcel-cv-boost": parcel_jobs.cv_boost_job,
    "parcel-holdout-boost": parcel_jobs.holdout_boost_job,
    "parcel-curve": parcel_jobs.training_curve,
    "parcel-stack": parcel_jobs.stack_job,
    "parcel-audit": parcel_scores.folder_audit,
    "parcel-ensemble": parcel_scores.ensemble_job,
    "parcel-weighted-blend": parcel_scores.weighted_blend_job,
    "parcel-blend-tuning": parcel_scores.blend_tuning_job,
    "parcel-agreement": parcel_scores.agreement_job,
    "stream-products": basket_streams.product_stats,
    "stream-user-products": basket_streams.user_product_history,
    "stream-listing-encoding": listing_streams.encode_listings,
    "stream-listing-scoring": listing_streams.score_listings,
    "stream-manager-weeks": listing_streams.manager_weekly_interest,
    "stream-listing-blend": listing_streams.blend_scores,
    "stream-question-scoring": question_streams.score_pairs,
}


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name:24} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="foldwright",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("input", help="the folder that holds the input tables or files")
    parser.add_argument(
        "output", help="the folder under which results and reports are written"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option, such as threshold=0.2 or learner.rounds=200",
    )
    return parser


def parse_options(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` strings into job kwargs; ``name.field`` overrides a dataclass field."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    options: dict[str, Any] = {}
    for setting in settings:
        path, _, raw_value = setting.partition("=")
        name, _, field = path.partition(".")
        if name not in defaults:
            raise ValueError(
                f"unknown option {name!r}; this job has: {', '.join(defaults)}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        current = options.get(name, defaults[name])
        options[name] = replace(current, **{field: value}) if field else value
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, saving its result as CSV unless the job writes its own output."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        options = parse_options(job, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldwright").setLevel(logging.INFO)

    spark = build_session(args.job, args.master)
    if "output" in inspect.signature(job).parameters:
        job(spark, args.input, args.output, **options)
    else:
        with Run(spark, args.job.replace("-", "_"), args.output) as run:
            write_csv(job(spark, args.input, **options), run.path("result.csv"))
