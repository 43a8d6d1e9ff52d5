"""CLI subcommands. Each passes its inputs and options to a single job."""

from argparse import Namespace
from collections.abc import Callable

from cartcast import schema, settings
from cartcast.cli.options import Inputs
from cartcast.jobs import (
    exports,
    features,
    ingestion,
    models,
    prediction,
    recommendation,
    refresh,
    report,
)
from cartcast.jobs.daily import DailyRun
from cartcast.operators import neighbors
from cartcast.operators.backtests import backtest_cart_rule
from cartcast.plans import all_queries
from cartcast.sources import readers
from cartcast.sources.lines import BEHAVIOR_LINES, get_valid_rows, parse_lines
from cartcast.sources.results import write_partitioned, write_result
from cartcast.sources.shop import Shop
from cartcast.streaming import aggregates, carts, lateness, routing, scoring

TRAINING_OPTIONS = "decay rank iterations regularization seed blocks"
FORMAT_OPTIONS = "input-format output-format"
RECOMMENDATION_OPTIONS = (
    f"log catalog category-model item-model output {FORMAT_OPTIONS} categories lift"
)

Job = Callable[[Inputs, Namespace], None]
COMMANDS: dict[str, tuple[Job, list[str]]] = {}


def command(options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, with the given `OPTIONS`."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = (job, options.split())
        return job

    return register


@command("files output")
def load_log(inputs: Inputs, args: Namespace) -> None:
    """Load behavior files into a typed log, quarantining invalid lines."""
    ingestion.load_behavior_lines(inputs.lines, args.output)


@command("files output")
def load_catalog(inputs: Inputs, args: Namespace) -> None:
    """Load catalog files into a typed catalog, quarantining invalid lines."""
    ingestion.load_catalog_lines(inputs.lines, args.output)


@command("catalog files output input-format")
def merge_catalog(inputs: Inputs, args: Namespace) -> None:
    """Upsert a newer catalog export into the stored catalog."""
    ingestion.merge_catalog_export(inputs.catalog, inputs.lines, args.output)


@command("log output input-format decay")
def affinity(inputs: Inputs, args: Namespace) -> None:
    """Write the time-decayed affinity of each user-item pair."""
    features.publish_affinity(inputs.log, args.output, args.decay)


@command("log output input-format output-format as-of slot purchase single-file")
def extract_features(inputs: Inputs, args: Namespace) -> None:
    """Write the user-item, user and item feature tables."""
    totals = features.extract_feature_tables(
        inputs.log,
        args.output,
        settings.FeatureOptions(args.as_of, args.slot, args.purchase),
        file_format=args.output_format,
        single_file=args.single_file,
    )
    report.show_summary("Feature tables", totals)


@command("log output input-format")
def export_audiences(inputs: Inputs, args: Namespace) -> None:
    """Write the distinct users and items for each behavior."""
    features.export_audiences(inputs.log, args.output)


@command(f"log catalog output {FORMAT_OPTIONS} day stride")
def predict(inputs: Inputs, args: Namespace) -> None:
    """Predict a day's purchases from open carts."""
    prediction.require_history(inputs.log, args.day)
    sources = (inputs.log, inputs.catalog)
    prediction.predict_purchases(
        *sources, args.output, args.day, args.stride, file_format=args.output_format
    )


@command("log catalog output day")
def predict_from_files(inputs: Inputs, args: Namespace) -> None:
    """Predict purchases directly from raw text files, quarantining invalid lines."""
    log, catalog = (
        readers.read_lines(inputs.spark, p, "csv") for p in (args.log, args.catalog)
    )
    prediction.require_history(
        get_valid_rows(parse_lines(log, BEHAVIOR_LINES)), args.day
    )
    prediction.predict_purchases_from_lines(log, catalog, args.output, args.day)


@command("log catalog output input-format day")
def estimate_probabilities(inputs: Inputs, args: Namespace) -> None:
    """Estimate a day's purchase probability for each known pair of user and catalog item."""
    prediction.require_history(inputs.log, args.day)
    pairs = prediction.estimate_purchase_probabilities(
        inputs.log, inputs.catalog, args.output, args.day
    )
    write_result(pairs, f"{args.output}/probabilities")


@command("lists output")
def export_candidates(inputs: Inputs, args: Namespace) -> None:
    """Merge the input candidate lists into one sorted file."""
    candidate_lists = readers.read_candidate_lists(inputs.spark, args.lists)
    prediction.export_candidates(candidate_lists, args.output)


@command("log catalog holdout-day input-format exclude-holdout-hour")
def backtest(inputs: Inputs, args: Namespace) -> None:
    """Show precision and recall of the cart rule for every window start."""
    metrics = backtest_cart_rule(
        inputs.log,
        inputs.catalog,
        args.holdout_day,
        exclude_holdout_hour=args.exclude_holdout_hour,
    )
    report.show_summary("Backtest", metrics)


@command(
    f"log catalog holdout-day output {FORMAT_OPTIONS} exclude-holdout-hour single-file"
)
def export_backtest_sets(inputs: Inputs, args: Namespace) -> None:
    """Write the cart rule's backtest results with the ground truth, predictions and hits."""
    prediction.export_backtest_sets(
        inputs.log,
        inputs.catalog,
        args.output,
        args.holdout_day,
        exclude_holdout_hour=args.exclude_holdout_hour,
        file_format=args.output_format,
        single_files=args.single_file,
    )


@command(f"log output input-format {TRAINING_OPTIONS}")
def train(inputs: Inputs, args: Namespace) -> None:
    """Train and save the category model and the item model."""
    models.train_models(inputs.log, args.output, inputs.als, args.decay)


@command("log category-model output input-format decay iterations regularization")
def refine_model(inputs: Inputs, args: Namespace) -> None:
    """Fine-tune a saved category model on the log."""
    sources = (inputs.log, inputs.category_model)
    models.refine_category_model(*sources, args.output, inputs.als, args.decay)


@command("log category-model output input-format decay regularization")
def add_new_users(inputs: Inputs, args: Namespace) -> None:
    """Add factors for new users to a saved category model without retraining it."""
    models.add_new_users(
        inputs.log, inputs.category_model, args.output, inputs.als, args.decay
    )


@command(f"log output input-format single-file {TRAINING_OPTIONS}")
def category_preferences(inputs: Inputs, args: Namespace) -> None:
    """Train a category model and rank the categories each user interacted with."""
    recommendation.learn_category_preferences(
        inputs.log, args.output, inputs.als, args.decay, single_file=args.single_file
    )


@command("log catalog category-model output input-format categories lift order")
def recommend_categories(inputs: Inputs, args: Namespace) -> None:
    """Recommend catalog categories that score above the user's mean times the lift."""
    sources = (inputs.log, inputs.catalog, inputs.category_model)
    recommendation.recommend_categories(
        *sources, args.output, args.categories, args.lift, args.order
    )


@command(RECOMMENDATION_OPTIONS)
def recommend_items(inputs: Inputs, args: Namespace) -> None:
    """Recommend catalog items from each user's top categories."""
    sources = (inputs.log, inputs.catalog, inputs.category_model, inputs.item_model)
    recommendation.recommend_items(
        *sources,
        args.output,
        args.categories,
        args.lift,
        file_format=args.output_format,
    )


@command(f"{RECOMMENDATION_OPTIONS} batches")
def recommend_items_batched(inputs: Inputs, args: Namespace) -> None:
    """Write item recommendations in batches of users, resuming an interrupted run."""
    sources = (inputs.log, inputs.catalog, inputs.category_model, inputs.item_model)
    batches = recommendation.recommend_items_batched(
        *sources, args.output, args.categories, args.lift, batches=args.batches
    )
    if args.output_format != "parquet":
        write_partitioned(
            batches, f"{args.output}/batch_files", ["batch"], args.output_format
        )


@command(
    "log catalog category-model item-model output input-format categories lift day batches"
)
def export_text_results(inputs: Inputs, args: Namespace) -> None:
    """Write the item recommendations, their user batches and the weekly cart lists as text."""
    prediction.require_history(inputs.log, args.day)
    sources = (inputs.log, inputs.catalog)
    als_models = (inputs.category_model, inputs.item_model)
    exports.recommend_and_export(
        *sources,
        *als_models,
        args.output,
        args.categories,
        args.lift,
        args.day,
        batches=args.batches,
    )


@command(f"log catalog output {FORMAT_OPTIONS} items neighbors")
def recommend_also_bought(inputs: Inputs, args: Namespace) -> None:
    """Recommend items to each buyer based on co-purchases. No model is required."""
    pairs = neighbors.recommend_also_bought(
        inputs.log, inputs.catalog, args.items, args.neighbors
    )
    write_result(pairs, f"{args.output}/also_bought", args.output_format)


@command(f"catalog item-model output {FORMAT_OPTIONS} items")
def similar_items(inputs: Inputs, args: Namespace) -> None:
    """Find the most similar catalog items for every item in the item model."""
    pairs = neighbors.similar_catalog_items(
        inputs.item_model, inputs.catalog, args.items
    )
    write_result(pairs, f"{args.output}/similar_items", args.output_format)


@command("log deliveries output input-format")
def merge_deliveries(inputs: Inputs, args: Namespace) -> None:
    """Merge deliveries into the deduplicated event store."""
    refresh.merge_deliveries(inputs.log, inputs.deliveries, args.output)


@command("log deliveries output input-format decay")
def refresh_affinity(inputs: Inputs, args: Namespace) -> None:
    """Upsert deliveries into the stored affinities."""
    refresh.refresh_affinity(inputs.log, inputs.deliveries, args.output, args.decay)


@command("log deliveries output to-day input-format")
def refresh_user_features(inputs: Inputs, args: Namespace) -> None:
    """Incrementally update the stored user features from the deliveries."""
    refresh.refresh_user_features(
        inputs.log, inputs.deliveries, args.output, args.to_day
    )


@command("log deliveries catalog output to-day input-format")
def refresh_prediction(inputs: Inputs, args: Namespace) -> None:
    """Refresh the stored prediction for a new day and write the changes."""
    sources = (inputs.log, inputs.deliveries, inputs.catalog)
    refresh.refresh_purchase_prediction(*sources, args.output, args.to_day)


@command("tables output to-day")
def daily(inputs: Inputs, args: Namespace) -> None:
    """Load, merge, rebuild features, retrain and predict, resuming an interrupted run."""
    DailyRun(Shop(inputs.spark, args.tables), args.output, args.to_day).run()


@command("name tables output")
def query(inputs: Inputs, args: Namespace) -> None:
    """Run a predefined query with the default settings and write its result."""
    write_result(
        all_queries()[args.name](inputs.spark, args.tables),
        f"{args.output}/{args.name}",
    )


@command("source output interval")
def stream_lines(inputs: Inputs, args: Namespace) -> None:
    """Load a stream of raw behavior lines into a typed log."""
    routing.load_behavior_lines(
        inputs.stream(schema.TEXT_LINES), args.output, args.interval
    ).wait()


@command("source log output input-format interval")
def stream_new_events(inputs: Inputs, args: Namespace) -> None:
    """Emit new events, deduplicating within the stream and against the log."""
    routing.pass_on_new_events(
        inputs.stream(), inputs.log, args.output, args.interval
    ).wait()


@command("source output interval")
def stream_late_rows(inputs: Inputs, args: Namespace) -> None:
    """Route rows that arrive more than a day late to a separate output."""
    lateness.divert_late_rows(
        inputs.stream(schema.DELIVERIES), args.output, args.interval
    ).wait()


@command("source output interval decay")
def stream_affinity(inputs: Inputs, args: Namespace) -> None:
    """Incrementally update category affinities."""
    events = inputs.stream()
    aggregates.maintain_category_affinity(
        events, args.output, args.interval, args.decay
    ).wait()


@command("source output interval")
def stream_weekly_counts(inputs: Inputs, args: Namespace) -> None:
    """Incrementally update behavior counts per category over a sliding one-week window."""
    aggregates.maintain_weekly_category_counts(
        inputs.stream(), args.output, args.interval
    ).wait()


@command("source output interval")
def stream_item_features(inputs: Inputs, args: Namespace) -> None:
    """Incrementally update each item's behavior counts, conversion rate and buyers."""
    aggregates.maintain_item_features(
        inputs.stream(), args.output, args.interval
    ).wait()


@command("source catalog output input-format interval")
def stream_open_carts(inputs: Inputs, args: Namespace) -> None:
    """Maintain the set of catalog items currently in carts."""
    carts.maintain_open_carts(
        inputs.stream(), inputs.catalog, args.output, args.interval
    ).wait()


@command("source output interval")
def stream_cart_outcomes(inputs: Inputs, args: Namespace) -> None:
    """Track each cart until it is purchased or abandoned."""
    carts.follow_carts(inputs.stream(), args.output, args.interval).wait()


@command("source log catalog item-model output input-format interval lift")
def stream_scores(inputs: Inputs, args: Namespace) -> None:
    """Score incoming actions and flag those above the user's mean times the lift."""
    sources = (inputs.stream(), inputs.log, inputs.catalog, inputs.item_model)
    scoring.score_actions(*sources, args.output, args.interval, args.lift).wait()
