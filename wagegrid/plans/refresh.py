"""Rebuild the visa and wage warehouse from the raw tables, in dependency order.

Each step reads its inputs from the published snapshots of earlier steps (which also cuts
the lineage between steps) and publishes its own output through the snapshot store, so:

* every output is replaced atomically, and a stopped run leaves the previous version
  readable;
* the refresh records its run id in the store's manifest; started again after a stop with
  the same input files, it skips the steps that run already published and continues; when a
  file has changed since, it starts afresh;
* a new run over the same inputs yields the same tables and row counts, never doubled.

Finally the six reports are written and published together in one version, and all outputs get
durable views in the catalog (``wagegrid_visa.v_prevailing_wage``), which later sessions read and
which switch to the new version. What the run before wrote is removed then, as far as this process wrote it
and no reader holds it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators.joins import hot_keys, skew_join
from wagegrid.operators.schema import conform
from wagegrid.plans import visa_reports as R
from wagegrid.plans import warehouse as W
from wagegrid.session import checkpoint_root, new_run_id
from wagegrid.sources import catalog, staging
from wagegrid.sources.inputs import input_version, read_input, schema_of
from wagegrid.sources.store import TableStore

NAMESPACE = "visa"
CATALOG_NAMESPACE = "wagegrid_visa"
STATE = "_refresh"
SOURCES = ("lca_filings", "employer_petitions", "oes_estimates")

# Published view name -> the report it shows (see ``Refresh.view``).
VIEWS = {view: name for name, view in R.VIEW_NAMES.items()}
TABLES = ("stage_filings", "stage_petitions", "stage_wage_survey", "model_employer", "model_application", "model_occupation",
          "model_ownership", "curate_employer", "curate_application", "curate_occupation", "curate_ownership")
CURATED_JSON = ("curate_employer", "curate_application", "curate_occupation", "curate_ownership")


def warehouse_store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_source(spark, NAMESPACE, source_dir)


def _ordered(df: DataFrame, name: str) -> DataFrame:
    """Published staging tables list partition columns last; restore the input order."""
    cols = [f.name for f in schema_of(name).fields]
    if "o_group" in cols:
        cols[cols.index("o_group")] = "grp"
    return df.select(*cols)


class Refresh:
    """One refresh run over ``source_dir`` into ``store``."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store
        self.version = input_version(spark, source_dir, SOURCES)
        self._hot_employers: DataFrame | None = None
        state = store.manifest().get(STATE, {})
        resumable = state and not state.get("done") and state.get("input") == self.version
        self.run_id = state["run"] if resumable else new_run_id()
        self.replaced = [*state.get("replaced", []), *([] if resumable or not state else [state["run"]])]
        if not resumable:
            self._note(done=False)

    # -- helpers
    def _note(self, done: bool) -> None:
        self.store.commit({STATE: {"run": self.run_id, "input": self.version, "done": done, "replaced": self.replaced}})

    def table(self, name: str) -> DataFrame:
        return self.store.table(name)

    def finished(self, name: str) -> bool:
        return self.store.manifest().get(name, {}).get("run") == self.run_id

    def step(self, name: str, build: Callable[[], dict[str, DataFrame]],
             partition_by: dict | None = None) -> None:
        if self.finished(name):
            return
        frames = {n: conform(df, W.CURATED_DDL[n]) if n in W.CURATED_DDL else df for n, df in build().items()}
        self.store.publish(frames, self.run_id, partition_by or {},
                           json_copies=[n for n in frames if n in CURATED_JSON])

    # -- the pipeline
    def filings(self) -> DataFrame:
        return _ordered(self.table("stage_filings"), "lca_filings")

    def survey(self) -> DataFrame:
        return _ordered(self.table("stage_wage_survey"), "oes_estimates").withColumnRenamed("grp", "o_group")

    def hot_employers(self) -> DataFrame:
        """Employer keys on very many filing lines. All joins of filings to employers spread the same few keys,
        so these are counted once in a run; a table derived from the filings has at most as many rows per key."""
        if self._hot_employers is None:
            checkpoint_root(self.spark)
            self._hot_employers = hot_keys(self.table("model_employer"), W.EMPLOYER_KEY).checkpoint()
        return self._hot_employers

    def steps(self) -> list[tuple[str, Callable[[], dict[str, DataFrame]], dict]]:
        """(output, builder, partitioning) in dependency order."""
        def read(name: str) -> DataFrame:
            return read_input(self.spark, self.source_dir, name)

        def staged(name: str, stage, source: str):
            def build() -> dict[str, DataFrame]:
                valid, bad = stage(read(source))
                return {name: valid, f"{name}_quarantine": bad}
            return name, build, {name: staging.STAGE_PARTITIONS[name]}

        t = self.table
        return [
            staged("stage_filings", staging.stage_filings, "lca_filings"),
            staged("stage_petitions", staging.stage_petitions, "employer_petitions"),
            staged("stage_wage_survey", staging.stage_wage_survey, "oes_estimates"),
            ("model_employer", lambda: {"model_employer": W.model_employer(self.filings())}, {}),
            ("model_application", lambda: {"model_application": W.model_application(self.filings())}, {}),
            ("model_occupation", lambda: {"model_occupation": W.model_occupation(self.filings())}, {}),
            ("model_ownership", lambda: {"model_ownership": W.model_ownership(self.survey())}, {}),
            ("curate_employer", lambda: {"curate_employer": W.curate_employer(t("model_employer"))}, {}),
            ("curate_application", lambda: {"curate_application": W.curate_application(
                t("model_application"), t("curate_employer"), hot=self.hot_employers())}, {}),
            ("curate_occupation", lambda: {"curate_occupation": W.curate_occupation(
                t("model_occupation"), t("curate_employer"), hot=self.hot_employers())}, {}),
            ("curate_ownership", lambda: {"curate_ownership": W.curate_ownership(t("model_ownership"))}, {}),
        ]

    def run(self, until: str | None = None) -> DataFrame | None:
        """Run every unfinished step; with ``until``, stop after that step (returns None).
        At the end the six reports are published, and all outputs are named for SQL."""
        catalog.create_namespace(self.spark, CATALOG_NAMESPACE)
        created = new_run_id()
        if catalog.create_tables(self.spark, self.store, W.CURATED_DDL, created):  # readers find typed, empty tables until the first run is done
            self.replaced.append(created)
        for name, build, partition_by in self.steps():
            self.step(name, build, partition_by)
            if name == until:
                return None

        if not all(self.finished(view) for view in VIEWS):
            self.store.publish({view: self.view(name) for view, name in VIEWS.items()}, self.run_id)
        manifest = self.store.manifest()
        outputs = [(name, "table", name) for name in TABLES] + [(name, "view", view) for view, name in VIEWS.items()]
        catalog.register_tables(self.spark, self.store)
        catalog.publish_views(self.spark, self.store, CATALOG_NAMESPACE, [stored for _, _, stored in outputs])
        self.replaced = self.store.retire(self.replaced)
        self._note(done=True)
        return self.spark.createDataFrame([(name, kind, int(manifest[stored]["rows"])) for name, kind, stored in outputs],
                                          "output string, kind string, row_count bigint")

    def view(self, name: str) -> DataFrame:
        t = self.table
        if name == "avg_employment":
            return R.avg_employment(t("model_ownership"), t("model_occupation"), t("model_employer"))
        if name == "below_market_jobs":
            return R.below_market_jobs(t("model_ownership"), t("model_occupation"))
        if name == "processing_time":
            return R.processing_time(t("curate_application"), t("curate_employer"))
        if name == "processing_time_detail":
            employers = t("curate_employer")
            hot = employers.join(F.broadcast(self.hot_employers()), W.EMPLOYER_KEY).groupBy("employer_id").agg(F.max("_buckets").alias("_buckets"))
            names = employers.select("employer_id", "employer_name")
            return R.processing_time_detail(skew_join(t("curate_application"), names, ["employer_id"], hot=hot))
        if name == "ownership_demand":
            return R.ownership_demand(t("curate_ownership"), t("curate_occupation"), t("curate_employer"))
        if name == "top_wages":
            return R.top_wages(t("curate_employer"), t("curate_occupation"), limit=100)
        raise KeyError(name)


def refresh_warehouse(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run (or resume) a full rebuild; returns (output, kind, row_count) per output."""
    return Refresh(spark, source_dir, store or warehouse_store(spark, source_dir)).run()


def current_warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The store of the published warehouse, refreshed first unless a finished refresh of the same input files
    still stands in it."""
    store = warehouse_store(spark, source_dir)
    manifest = store.manifest()
    state = manifest.get(STATE, {})
    whole = all(manifest.get(name, {}).get("run") == state.get("run") for name in (*TABLES, *VIEWS))
    if not (state.get("done") and whole and state["input"] == input_version(spark, source_dir, SOURCES)):
        refresh_warehouse(spark, source_dir, store)
    return store


# ------------------------------------------------------------------------- runners
def run_refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_warehouse(spark, source_dir)


def _publish_stage(spark: SparkSession, source_dir: str, name: str, source: str, stage) -> DataFrame:
    store = warehouse_store(spark, source_dir)
    valid, bad = stage(read_input(spark, source_dir, source))
    entries = store.publish({name: valid, f"{name}_quarantine": bad}, partition_by={name: staging.STAGE_PARTITIONS[name]})
    return _ordered(store.snapshot(entries[name]), source)


def run_stage_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_stage(spark, source_dir, "stage_filings", "lca_filings", staging.stage_filings)


def run_stage_petitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_stage(spark, source_dir, "stage_petitions", "employer_petitions", staging.stage_petitions)


def run_stage_wage_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_stage(spark, source_dir, "stage_wage_survey", "oes_estimates", staging.stage_wage_survey)


def _publish_output(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = warehouse_store(spark, source_dir)
    entries = store.publish({name: df}, new_run_id(), json_copies=[name] if name in CURATED_JSON else [])
    return store.snapshot(entries[name])


def run_model_employer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_output(spark, source_dir, "model_employer", W.Warehouse(spark, source_dir).employer())


def run_model_application(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_output(spark, source_dir, "model_application", W.Warehouse(spark, source_dir).application())


def run_model_occupation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_output(spark, source_dir, "model_occupation", W.Warehouse(spark, source_dir).occupation())


def run_model_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_output(spark, source_dir, "model_ownership", W.Warehouse(spark, source_dir).ownership())


def run_curate_employer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_output(spark, source_dir, "curate_employer",
                           W.Warehouse(spark, source_dir).curated_employer())


def run_curate_application(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_output(spark, source_dir, "curate_application",
                           W.Warehouse(spark, source_dir).curated_application())


def run_curate_occupation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_output(spark, source_dir, "curate_occupation",
                           W.Warehouse(spark, source_dir).curated_occupation())


def run_curate_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_output(spark, source_dir, "curate_ownership",
                           W.Warehouse(spark, source_dir).curated_ownership())
