"""Migrate an internet cafe chain's customers from wide spreadsheet exports into 14 target tables."""

from carryover.dataset import Dataset
from carryover.plans.increments import top_up
from carryover.plans.jobs import migrate, migrate_csv_files, migrate_export
from carryover.plans.migration import Migration
from carryover.runtime.session import build_session
from carryover.settings import Load
from carryover.sources.snapshot import read_snapshot
from carryover.sources.target import read_target

__all__ = [
    "Dataset",
    "Load",
    "Migration",
    "build_session",
    "migrate",
    "migrate_csv_files",
    "migrate_export",
    "read_snapshot",
    "read_target",
    "top_up",
]
