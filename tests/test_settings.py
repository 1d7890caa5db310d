"""Tests that invalid settings are rejected on construction and user session config is preserved."""

from __future__ import annotations

import math
from datetime import date
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tickweave import scratch
from tickweave.session import configure_session
from tickweave.settings import SettingsError, split_list
from tickweave.sources.topics import FolderBroker, KafkaBroker
from tickweave.streaming.publishers import PublishDestination

# Dummy value. All addresses and usernames in these tests are also fake.
PASSWORD = "made-up-password"

PLAINTEXT_BROKER = KafkaBroker("broker.example:9092", protocol="PLAINTEXT")
FOLDER_BROKER = FolderBroker("topics")


def test_split_list_trims_and_removes_blanks_and_duplicates():
    assert split_list(" a, ,b,a ,") == ["a", "b"]


def test_configure_session_forces_utc_and_preserves_tuning(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Lisbon")
    configure("spark.sql.shuffle.partitions", "3")
    configure_session(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_materialize_writes_files_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert materialized_df.inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in file_path
        for file_path in materialized_df.inputFiles()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock(
        conf={"spark.master": "yarn"},
        **{"sparkContext.getCheckpointDir.return_value": None},
    )
    with pytest.raises(SettingsError, match="every executor"):
        scratch.scratch_path(cluster_session, "numbers")
