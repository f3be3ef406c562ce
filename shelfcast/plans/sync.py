"""The daily run for all shops: from fetched variants to published feeds.

``build`` maps, validates and guards the rows and writes the new files apart from the live ones.
``publish`` delivers them, and only then patches, switches the live snapshot and saves the state.
Every step is a table in the run's folder, written once. Starting a stopped run again with the same
options goes on after its last finished step.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rules import first_match
from shelfcast.operators import outcomes
from shelfcast.operators.delta import build_patches
from shelfcast.operators.diff import changes, pair_items
from shelfcast.operators.guards import guard_snapshots
from shelfcast.operators.mapping import is_active
from shelfcast.operators.push_outcomes import summarize_push_outcomes
from shelfcast.operators.redaction import Redaction
from shelfcast.operators.retries import simulate_push
from shelfcast.operators.settings import resolve_settings
from shelfcast.operators.skew import (
    join_lookup,
    is_broadcastable,
    key_sieve,
    of_shops,
    split_by_bloom_filter,
)
from shelfcast.operators.snapshots import (
    get_latest_states,
    pack_state,
    snapshots,
    unpack_state,
)
from shelfcast.operators.validation import Check
from shelfcast.plans.report import (
    build_report,
    compute_push_metrics,
    compute_request_metrics,
    compute_snapshot_metrics,
)
from shelfcast.plans.workspace import ACCOUNTED, Workspace
from shelfcast.schemas import ITEM_KEY, SAVED_STATES
from shelfcast.session import run_concurrently
from shelfcast.sinks.delivery import deliver
from shelfcast.sinks.formats import read_feeds
from shelfcast.sinks.notices import write_notices
from shelfcast.sinks.outbox import write_outbox
from shelfcast.sinks.patch_sender import Receiver, send_requests
from shelfcast.sinks.reject_reports import write_reject_reports
from shelfcast.sinks.shard_files import write_shard_files
from shelfcast.sources.bulk_export import ingest_export
from shelfcast.storage.folders import staging_for
from shelfcast.storage.tables import create_empty_dataframe, write_once

_DICTIONARY_COLUMNS = ("shop_id", "outcome", "reason", "saved_at", "version")


@dataclass(frozen=True)
class SyncOptions:
    """How to run.

    ``dry_run``       build the files and reports, but deliver nothing and save nothing
    ``delta``         also write patches for the stock and title changes since the saved state
    ``limit``         publish only each shop's first so many good rows, and don't save them as its state
    ``active_only``   drop drafts and archived products at the source, so they don't count as rejects
    ``extra_checks``  rules of your own that a feed row has to pass
    ``receiver``      where to send the patches, or a table of its replies; without one they stay in the outbox
    ``retry_pushes``  don't save the state of a shop whose push failed, so that the next run sends it again
    ``notify``        also write a closing message for each shop
    ``redaction``     what to keep out of the report
    ``sequence``      tells apart runs with the same ``run_at``; a later one needs a higher number
    """

    run_at: datetime
    dry_run: bool = False
    delta: bool = False
    limit: int | None = None
    active_only: bool = False
    extra_checks: Sequence[Check] = ()
    receiver: Receiver | DataFrame | None = None
    retry_pushes: bool = False
    notify: bool = False
    redaction: Redaction = field(default_factory=Redaction)
    sequence: int = 0

    def __post_init__(self) -> None:
        if self.run_at.tzinfo is None:
            raise ValueError("run_at needs a time zone")
        if self.limit is not None and self.limit < 1:
            raise ValueError("the limit must be at least 1")

    @property
    def writes_patches(self) -> bool:
        return self.delta and not self.dry_run

    @property
    def sends_patches(self) -> bool:
        return self.writes_patches and self.receiver is not None

    @property
    def run_date(self) -> date:
        return self.run_at.astimezone(UTC).date()

    @property
    def time_stamp(self) -> str:
        return f"{self.run_at.astimezone(UTC):%Y%m%dT%H%M%SZ}"

    @property
    def run_name(self) -> str:
        """Names the run's folders. Names sort by time, and runs with different switches never share one."""
        switches = {
            "dry": self.dry_run,
            "delta": self.delta,
            f"limit{self.limit}": self.limit,
            "active": self.active_only,
        }
        suffix = "".join(f"-{name}" for name, is_on in switches.items() if is_on)
        return (
            self.time_stamp
            + (f"_{self.sequence:04d}" if self.sequence else "")
            + suffix
        )


def _step(build: Callable[["SyncRun"], DataFrame]) -> cached_property:
    """A table of the run that is built on first use and read from the run's folder ever after."""

    @wraps(build)
    def stored(run: "SyncRun") -> DataFrame:
        return run.table(build.__name__, partial(build, run))

    return cached_property(stored)


class SyncRun:
    """One run over the shops in ``configs``. ``source_failures`` (shop_id, failure) keeps shops from publishing."""

    def __init__(
        self,
        workspace: Workspace,
        configs: DataFrame,
        variants: DataFrame,
        options: SyncOptions,
        source_failures: DataFrame | None = None,
    ):
        self.workspace = workspace
        self.spark = workspace.spark
        self.options = options
        self.name = options.run_name
        self._configs = configs
        self._variants = (
            variants.filter(is_active()) if options.active_only else variants
        )
        self._source_failures = source_failures
        self._history = create_empty_dataframe(self.spark, SAVED_STATES)
        self._started = time.monotonic()

    @classmethod
    def from_export(
        cls,
        workspace: Workspace,
        configs: DataFrame,
        lines: DataFrame,
        options: SyncOptions,
        paged: DataFrame | None = None,
    ) -> "SyncRun":
        """A run over the shops that have bulk export lines. A shop with a corrupt line doesn't publish.

        With ``paged`` variants, all other shops run too, and take their rows from there.
        """
        with staging_for(options.run_name):
            export = ingest_export(
                lines, f"{workspace.run_folder(options.run_name)}/export"
            )
        exporting = export.lines.select("shop_id").distinct()
        variants = export.variants()
        if paged is None:
            configs = configs.join(exporting, "shop_id", "left_semi")
        else:
            variants = variants.unionByName(
                join_lookup(
                    paged, exporting, ["shop_id"], spread="fetch_seq", how="left_anti"
                )
            )
        return cls(workspace, configs, variants, options, export.failures())

    def execute(self, history: DataFrame | None = None) -> DataFrame:
        """Do whatever is left of the run and return its report."""
        self.build(history)
        self.publish()
        if self.options.notify:
            self._finish("notices")
        return self.report

    def build(self, history: DataFrame | None = None) -> None:
        """Write the run's own output and the reject reports. No published feed is touched.

        If the workspace has no state yet, the run starts from ``history``: states that earlier runs saved elsewhere.
        """
        if history is not None:
            self._history = history
        self.workspace.clear_staging(self.name)
        self._finish("earlier_state", "feed")
        self._finish("manifest", "reject_reports", "changes")

    def publish(self) -> None:
        """Deliver the files, then record them as the live snapshot and the state of the shops that got them."""
        if self.options.dry_run:
            return
        if any(
            version > self.name for version in self.workspace.feeds.index.versions()
        ):
            raise RuntimeError(
                f"a later run has been published, so {self.name} would bring back older feeds"
            )
        self._finish("deliveries")
        # Patches come before the state: once that is saved, no later run would find these changes again.
        if self.options.writes_patches:
            self._finish("pushes" if self.options.sends_patches else "requests")
        with staging_for(self.name):
            run_concurrently(self.spark, self._switch_live_feeds, self._save_state)

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """The table of this name in the run's folder, which is built now unless it is already there."""
        path = f"{self.workspace.run_folder(self.name)}/{name}"
        with staging_for(self.name):
            return write_once(
                self.spark, path, build, partition_by, _DICTIONARY_COLUMNS
            )

    @_step
    def settings(self) -> DataFrame:
        return resolve_settings(self._configs)

    @cached_property
    def screened(self) -> DataFrame:
        """Every variant, mapped and validated. This is the run's only pass over its input."""
        screen = partial(
            outcomes.screen_variants,
            self._variants,
            self.settings,
            self.options.run_date,
        )
        return self.table(
            f"{ACCOUNTED}/screened", partial(screen, self.options.extra_checks)
        )

    @_step
    def repeats(self) -> DataFrame:
        return outcomes.find_duplicate_items(self.screened, "fetch_seq")

    @cached_property
    def accounted(self) -> DataFrame:
        """Every variant with its final outcome. All later steps start from this.

        Only the rows of repeated items can change their outcome, so the catalog isn't stored a second time. A few
        repeats are looked up as it is read. If there are many, the rows that may be theirs are joined once and stored.
        """

        def settled(rows: DataFrame) -> DataFrame:
            return outcomes.mark_duplicates(rows, self.repeats, "fetch_seq").drop(
                "first_claim"
            )

        if is_broadcastable(self.repeats):
            return settled(self.screened)
        sieve = self.table(
            f"{ACCOUNTED}/sieve", partial(key_sieve, self.repeats, ITEM_KEY)
        )
        contested, uncontested = split_by_bloom_filter(self.screened, sieve, ITEM_KEY)
        return self.table(
            f"{ACCOUNTED}/contested", partial(settled, contested)
        ).unionByName(uncontested)

    @_step
    def cutoffs(self) -> DataFrame:
        return outcomes.compute_limit_cutoffs(self.accounted, self.options.limit)

    @cached_property
    def rows(self) -> DataFrame:
        """Every row that the run takes, with its final outcome."""
        return (
            outcomes.apply_cutoffs(self.accounted, self.cutoffs)
            if self.options.limit
            else self.accounted
        )

    @_step
    def verdicts(self) -> DataFrame:
        """Per shop, its counters and whether it may publish."""
        return guard_snapshots(self.rows, self.settings, self._source_failures)

    @cached_property
    def feed(self) -> DataFrame:
        """The written rows of the shops that passed the guards."""
        return of_shops(self.rows.filter(outcomes.WRITTEN_FILTER), self._passed)

    @_step
    def quarantine(self) -> DataFrame:
        """Every rejected row with its outcome, reason and ``faults``, also those of shops that don't publish."""
        return outcomes.with_faults(
            self.rows.filter(outcomes.REJECTED_FILTER), self.options.extra_checks
        )

    @_step
    def reject_reports(self) -> DataFrame:
        return write_reject_reports(
            self.quarantine, self._passed, self.workspace.rejects_folder
        )

    @_step
    def manifest(self) -> DataFrame:
        """Writes the run's shard files and lists them."""
        sizes = self.verdicts.filter("verdict = 'ok'").selectExpr(
            "shop_id", "written AS count"
        )
        folder = self.workspace.feeds.folder_of(self.name)
        return write_shard_files(
            self.rows.filter(outcomes.WRITTEN_FILTER),
            self.settings,
            folder,
            sizes=sizes,
        )

    @cached_property
    def earlier_state(self) -> DataFrame:
        """The state from before the run, even if a stopped attempt of it has already saved the new one.

        A history is kept in the run's own folder. It reaches the state store only if the run saves.
        """
        if self.workspace.state.is_empty(before=self.name):
            return self.table(
                "imported_state", lambda: get_latest_states(self._history)
            )
        return self.workspace.state.read(before=self.name)

    @property
    def baseline(self) -> DataFrame:
        return unpack_state(snapshots(self.earlier_state))

    @_step
    def changes(self) -> DataFrame:
        """What the new feeds add, remove and change against the baseline."""
        return changes(pair_items(of_shops(self.baseline, self._passed), self.feed))

    @_step
    def deliveries(self) -> DataFrame:
        """Per shop that passed the guards, its ``delivery`` and any ``error``.

        A feed with the same files as the live one is ``skipped`` if the shop asks for that, and otherwise
        ``delivered_unchanged``. Any other is ``delivered`` or has ``failed``.
        """
        feeds = self.workspace.feeds
        unchanged = feeds.unchanged_shops(self.name, self.manifest).join(
            self.settings, "shop_id"
        )
        unchanged = unchanged.selectExpr(
            "shop_id", "skip_upload_when_unchanged AS skips"
        )
        due = self.manifest.join(unchanged.filter("skips"), "shop_id", "left_anti")
        attempts = deliver(
            due,
            feeds.folder_of(self.name),
            self.workspace.drop_folder,
            feeds.files(before=self.name),
        )
        endings = {
            "failed": F.isnotnull("error"),
            "skipped": F.col("skips"),
            "delivered_unchanged": ~F.col("skips"),
        }
        shops = attempts.join(unchanged, "shop_id", "full")
        return shops.select(
            "shop_id",
            "error",
            first_match(endings, otherwise="delivered").alias("delivery"),
        )

    @_step
    def requests(self) -> DataFrame:
        """The patch requests in the run's outbox."""
        patches = build_patches(
            self.changes, self.settings.join(self._published, "shop_id", "left_semi")
        )
        return write_outbox(patches, self.workspace.outbox_folder(self.name))

    @_step
    def responses(self) -> DataFrame:
        outbox = self.workspace.outbox_folder(self.name)
        push_id = int(self.options.run_at.timestamp())
        if isinstance(self.options.receiver, Receiver):
            return send_requests(self.requests, outbox, self.options.receiver, push_id)
        return simulate_push(self.requests, self.options.receiver, push_id)

    @_step
    def pushes(self) -> DataFrame:
        return summarize_push_outcomes(self.responses)

    @_step
    def report(self) -> DataFrame:
        """Written last, so that only a finished run has a report."""
        facts = compute_snapshot_metrics(
            self.rows.filter(outcomes.WRITTEN_FILTER),
            self.manifest,
            self.baseline,
            self.changes,
        )
        if not self.options.dry_run:
            facts.append(self.deliveries)
        if self.options.writes_patches:
            facts.append(compute_request_metrics(self.requests))
        if self.options.sends_patches:
            facts.append(compute_push_metrics(self.pushes))
        duration = time.monotonic() - self._started
        return build_report(
            self.settings, self.verdicts, facts, self.options.redaction, duration
        )

    @_step
    def notices(self) -> DataFrame:
        return write_notices(self.report, self.workspace.notices_folder(self.name))

    def read_delivered(self) -> DataFrame:
        """What the receiver finds in the drop folder for the shops that this run has published."""
        return of_shops(
            read_feeds(self.spark, self.workspace.drop_folder), self._published
        )

    @property
    def _passed(self) -> DataFrame:
        return self.verdicts.filter("verdict = 'ok'").select("shop_id")

    @property
    def _published(self) -> DataFrame:
        return self.deliveries.filter("delivery != 'failed'").select("shop_id")

    def _finish(self, *steps: str) -> None:
        run_concurrently(self.spark, *(partial(getattr, self, step) for step in steps))

    def _switch_live_feeds(self) -> None:
        self.workspace.feeds.switch_to(
            self.name, self.manifest.join(self._published, "shop_id", "left_semi")
        )

    def _save_state(self) -> None:
        if self.options.limit:
            return
        saving = self._published
        if self.options.sends_patches and self.options.retry_pushes:
            saving = saving.join(
                self.pushes.filter("outcome = 'failed'"), "shop_id", "left_anti"
            )
        states = pack_state(of_shops(self.feed, saving), self.options.run_at)
        digests = self.manifest.selectExpr(
            "shop_id", "content_sha256 AS digest"
        ).distinct()
        self.workspace.state.save(
            self.name,
            states,
            saving.join(digests, "shop_id", "left"),
            self.earlier_state,
        )
