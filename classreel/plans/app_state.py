"""Shared store for ratings, the vote log and classrooms, and the logic that applies write requests to it.

Batch and streaming jobs both use this module, so either can resume where the other stopped and readers see the
writes of both.
"""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from classreel.operators import classroom_updates, requests, running_mean, vote_log
from classreel.operators.skew import lookup
from classreel.plans.inputs import Inputs
from classreel.plans.outputs import Outputs, RequestBatch, committed_log
from classreel.session import run_concurrently
from classreel.sources import schemas
from classreel.sources.keyed import KeyedTable
from classreel.sources.tables import union_all
from classreel.sources.workspace import materialize, materialize_and_measure

CLASS_ROUTES = ["replace_class", "assign_video", "assign_talk"]
LAST_SEGMENT = slice(-1, None)

_ASSIGNMENT_LOG = "seq bigint, class_id string, prof_email string, subject string, video_id string, date_text string"


class AppState:
    """The ``talk_ratings``, ``vote_log`` and ``classrooms`` tables in ``outputs``, initialized from ``inputs``.

    Each write method takes raw requests, skips other routes and already applied requests, and logs the rest with
    their status. Batch jobs write full snapshots. With ``changes_only``, as used in streaming, only the affected rows
    are processed and written.
    """

    def __init__(self, inputs: Inputs, outputs: Outputs, changes_only: bool = False):
        self._inputs = inputs
        self._outputs = outputs
        self._changes_only = changes_only
        self.ratings = KeyedTable(outputs["talk_ratings"], ["talk_id"])
        self.classrooms = KeyedTable(outputs["classrooms"], ["class_id"])

    def submit_ratings(self, raw_requests: DataFrame, talk_ids: DataFrame) -> None:
        """Apply votes to the running means. Ratings for unknown talk ids are kept, since the talk may arrive later."""
        batch = RequestBatch(
            self.ratings.versions, raw_requests, ["submit_rating"], self._changes_only
        )
        if self._can_skip(batch):
            return
        stored = (
            self.ratings.read() if batch.previous else self._inputs.starting_ratings
        )
        votes = _filter_accepted(
            batch.file(requests.validate_votes(batch.requests, talk_ids))
        )
        updated = running_mean.apply_votes(stored, votes)
        if self._changes_only and batch.previous:
            batch.commit(updated, self.ratings.upsert)
        else:
            all_ratings = talk_ids.withColumn("is_talk", lit(True)).join(
                stored.drop("is_talk"), "talk_id", "full"
            )
            batch.commit(
                running_mean.update_ratings(all_ratings, updated), self.ratings.replace
            )

    def log_votes(self, raw_requests: DataFrame) -> None:
        """Append votes to the log and write a response for each to ``log_vote_answers``.

        The ``vote_totals`` table holds each talk's sum and count, so the log is scanned only on the first run or when
        the input log has changed.
        """
        batch = RequestBatch(
            self._outputs["vote_log"], raw_requests, ["log_vote"], self._changes_only
        )
        if self._can_skip(batch):
            return
        logged = batch.file(requests.validate_log_votes(batch.requests))
        totals = KeyedTable(self._outputs["vote_totals"], ["talk_id"])
        votes = _filter_accepted(logged)
        batch_totals = vote_log.vote_totals(vote_log.valid_votes(votes), "talk_id")
        if batch.noted.get("loaded_log") == self._loaded_log:
            prior_totals, write_totals = (
                totals.read(before=batch.number).join(batch_totals, "talk_id", "semi"),
                totals.upsert,
            )
            log_end = batch.noted["log_end"]
        else:
            log_totals = vote_log.aggregate_vote_log(
                self._inputs.log_with(self._outputs["vote_log"])
            )
            log_totals, metrics = materialize_and_measure(
                log_totals, "log-totals", end=F.max("last_seq")
            )
            prior_totals, write_totals = (
                log_totals.filter("talk_id IS NOT NULL").drop("last_seq"),
                totals.replace,
            )
            log_end = metrics["end"]

        vote_requests = logged.select(
            "seq", "talk_id", "student_id", "rating", "status"
        )
        responses = self._outputs["log_vote_answers"]
        _, _, (new_rows, log_end) = run_concurrently(
            self._outputs.spark,
            lambda: responses.write(
                vote_log.answer_log_votes(prior_totals, vote_requests),
                number=batch.number,
            ),
            lambda: write_totals(
                vote_log.merge_vote_totals(
                    prior_totals.unionByName(batch_totals), "talk_id"
                ),
                batch.number,
            ),
            partial(vote_log.append_vote_log, log_end, votes, current_timestamp()),
        )
        batch.commit(new_rows, loaded_log=self._loaded_log, log_end=log_end)

    def assign_videos(self, raw_requests: DataFrame) -> None:
        """Append assignments to their classes' lists and to ``assignment_log``."""
        batch = RequestBatch(
            self.classrooms.versions, raw_requests, ["assign_video"], self._changes_only
        )
        if not self._can_skip(batch):
            classes = self._classes_before(batch.number)
            logged = batch.file(
                requests.validate_assignments(batch.requests, classes), keep_bodies=True
            )
            entries = _filter_accepted(logged).select(
                "seq", "class_id", *schemas.ASSIGNMENT.names
            )
            self._commit_classes(
                batch,
                classroom_updates.append_assignments,
                batch.append("assignment_log", entries),
            )

    def assign_talks(self, raw_requests: DataFrame) -> None:
        """Add talks to each class's set if absent, and log the new pairs in ``new_assigned_talks``."""
        batch = RequestBatch(
            self.classrooms.versions, raw_requests, ["assign_talk"], self._changes_only
        )
        if not self._can_skip(batch):
            classes = self._classes_before(batch.number)
            logged = batch.file(
                requests.validate_talk_additions(batch.requests, classes),
                keep_bodies=True,
            )
            pairs = batch.append(
                "new_assigned_talks",
                classroom_updates.find_new_assignments(
                    classes, _filter_accepted(logged)
                ),
            )
            self._commit_classes(batch, classroom_updates.assign_if_absent, pairs)

    def replace_classes(self, raw_requests: DataFrame) -> None:
        """Replace classes with incoming rosters, matching on class name."""
        batch = RequestBatch(
            self.classrooms.versions,
            raw_requests,
            ["replace_class"],
            self._changes_only,
        )
        if not self._can_skip(batch):
            rosters = _filter_accepted(
                batch.file(requests.validate_rosters(batch.requests), keep_bodies=True)
            )
            replaced = classroom_updates.replace_classrooms(
                self._classes_before(batch.number), rosters
            )
            batch.commit(replaced, self.classrooms.replace)

    def replay_class_requests(self, raw_requests: DataFrame) -> None:
        """Apply roster, video assignment and talk assignment requests together, in ``seq`` order.

        The three single-route methods above can apply requests out of order across routes. This method therefore
        starts from the last version it committed and replays the requests logged since, along with the pending ones.
        """
        batch = RequestBatch(
            self.classrooms.versions, raw_requests, CLASS_ROUTES, self._changes_only
        )
        n_versions, n_segments = batch.noted.get("in_order", (0, 0))
        if n_versions == batch.number and batch.is_idle:
            return
        read_log = partial(
            committed_log,
            self.classrooms.versions,
            "classroom_requests",
            schemas.TABLES["write_requests"],
        )
        classes = self._classes_before(n_versions)
        pending = batch.requests.unionByName(read_log(slice(n_segments, None)))
        used_ids = [
            read_log(slice(n_segments))
            .filter("route = 'replace_class'")
            .select("class_id")
        ]
        if self._inputs.has("classrooms"):
            used_ids.append(self._inputs["classrooms"].select("class_id"))
        validated = classroom_updates.validate_in_order(
            pending, classes, union_all(used_ids)
        )
        accepted = _filter_accepted(batch.file(validated, keep_bodies=True))
        write = self.classrooms.replace

        if self._changes_only and n_versions == batch.number > 0:
            matched = lookup(
                classes, accepted.select("class_name", "route").distinct(), "class_name"
            )
            write = partial(
                self.classrooms.upsert,
                removed=matched.filter("route = 'replace_class'"),
            )
            classes = _get_affected_classes(
                classes, matched.select("class_id").union(accepted.select("class_id"))
            )
        replay_checkpoint = [batch.number + 1, batch.pieces["classroom_requests"]]
        batch.commit(
            classroom_updates.replay_requests(classes, accepted),
            write,
            in_order=replay_checkpoint,
        )

    def assignment_log(self, pieces: slice = slice(None)) -> DataFrame:
        """Return the entries appended by ``assign_videos``, with their ``seq`` and ``class_id``."""
        return committed_log(
            self.classrooms.versions, "assignment_log", _ASSIGNMENT_LOG, pieces
        )

    def new_assigned_talks(self, pieces: slice = slice(None)) -> DataFrame:
        """Return the (class, talk) pairs added by ``assign_talks``."""
        return committed_log(
            self.classrooms.versions,
            "new_assigned_talks",
            "class_id string, talk_id string",
            pieces,
        )

    @cached_property
    def _loaded_log(self) -> list[int]:
        return self._inputs.signature("vote_log")

    def _can_skip(self, batch: RequestBatch) -> bool:
        return batch.is_idle if self._changes_only else batch.is_rerun

    def _classes_before(self, number: int) -> DataFrame:
        if number:
            return self.classrooms.read(before=number)
        return self._inputs["classrooms"].selectExpr("*", "false AS is_new")

    def _commit_classes(
        self,
        batch: RequestBatch,
        update: Callable[[DataFrame, DataFrame], DataFrame],
        changes: DataFrame,
    ) -> None:
        classes = self._classes_before(batch.number)
        if self._changes_only and batch.previous:
            batch.commit(
                update(_get_affected_classes(classes, changes), changes),
                self.classrooms.upsert,
            )
        else:
            batch.commit(update(classes, changes), self.classrooms.replace)


def _filter_accepted(logged: DataFrame) -> DataFrame:
    return logged.filter("outcome = 'accepted'")


def _get_affected_classes(classes: DataFrame, changes: DataFrame) -> DataFrame:
    return materialize(
        classes.join(changes.select("class_id").distinct(), "class_id", "semi"),
        "touched-classes",
    )
