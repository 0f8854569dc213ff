"""The nightly job: from a landing drop's raw lines to the review queue of the next morning.

Every step reads what the step before has committed and commits its own table in one piece. A stop at any point leaves
finished steps finished; a rerun repeats them with the same result and goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.models import frames, training
from fraudlens.operators import features as feat
from fraudlens.operators.metrics import check_k
from fraudlens.operators.ordering import global_row_number
from fraudlens.plans import landing
from fraudlens.plans.landing import ORIGIN
from fraudlens.plans.models import stored_models, train_models
from fraudlens.schema import FEATURE_TABLE_COLUMNS
from fraudlens.session import materialize, warehouse_dir
from fraudlens.sources.store import StoredTable


def refresh_cards(table: StoredTable, merged: DataFrame, changed: DataFrame) -> DataFrame:
    """Bring the stored features up to the merged transactions; only cards in ``changed`` (``cc_num``) are computed again.

    A replacing row may move to another card, so a card whose stored rows the merge no longer holds counts as changed too.
    """
    if not table.exists():
        table.replace(feat.build_features(merged, carry=ORIGIN, keep_all=True))
        return table.read()
    before = table.read()
    held = merged.select("trans_num", "cc_num")
    left = before.select("trans_num", "cc_num").join(held, before["trans_num"].eqNullSafe(held["trans_num"])
                                                     & before["cc_num"].eqNullSafe(held["cc_num"]), "left_anti").select("cc_num")
    cards = materialize(changed.union(left).distinct().select(F.col("cc_num").alias("__card")))
    restated = feat.build_features(merged.join(cards, feat.same_card(), "left_semi"), carry=ORIGIN, keep_all=True)
    table.replace(before.join(cards, feat.same_card(), "left_anti").select(*restated.columns).unionByName(restated))
    return table.read()


def nightly_fraud_run(spark: SparkSession, data_dir: str, k: float = 1.0, model: str = training.NEURAL,
                      store_root: str | None = None) -> DataFrame:
    """Merge a landing drop, refresh the features, score the drop's transactions with the stored model and rank them.

    The best ``k`` percent make up the review queue. The model is the one that :func:`train_models` stored; without one it
    is trained first, on the transactions before the drop.
    """
    k, root = check_k(k), store_root or warehouse_dir(spark)
    if model not in stored_models(spark, f"{root}/models"):
        train_models(spark, data_dir, [model], store_root=root)
    landing.run_upsert(spark, data_dir, root)
    merged = StoredTable(spark, f"{root}/transactions").read()
    files = landing.transaction_file_listing(spark, data_dir).select("file_name")
    dropped = merged.join(files, "file_name", "left_semi").select("cc_num")
    features = refresh_cards(StoredTable(spark, f"{root}/merged_features"), merged, dropped)
    new = features.join(files, "file_name", "left_semi").select(*FEATURE_TABLE_COLUMNS)
    scores = training.load_model(spark, f"{root}/models/{model}").score(frames.with_feature_array(new), ["trans_num"])
    ranked = global_row_number(scores, [F.col("score").desc(), "trans_num"], "queue_rank")
    queue = StoredTable(spark, f"{root}/review_queue")
    in_queue = F.col("queue_rank") <= int(new.count() * k / 100)
    queue.replace(new.select("trans_num", "cc_num", "trans_ts", "amt").join(ranked, "trans_num").select(
        "trans_num", "cc_num", "trans_ts", "amt", F.lit(model).alias("model"), "score", "queue_rank", in_queue.alias("in_queue")))
    return queue.read()
