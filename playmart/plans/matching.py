"""Catalogue songs that unmatched plays most likely mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.edits import near_pairs
from playmart.plans.audits import unmatched_plays_from
from playmart.plans.star import events_stage_of, songs_stage_of


def normal_form(text: str) -> Column:
    """Lower case, with single blanks between words and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))


def suggest_catalog_matches_from(unmatched: DataFrame, songs_stage: DataFrame) -> DataFrame:
    """For each play text of ``unmatched`` (artist, song, plays), the nearest catalogue song.

    A song is near if artist or title is the same in normal form and the other
    at most two edits away. Texts that differ in case or blanks only are found
    by a plain join; the index of near texts holds only songs whose artist or
    title some other text names.
    """
    texts = unmatched.where("artist IS NOT NULL AND song IS NOT NULL").select(
        "artist", "song", "plays", normal_form("artist").alias("its_artist"), normal_form("song").alias("its_song"))
    songs = songs_stage.where("artist_name IS NOT NULL AND title IS NOT NULL AND song_id IS NOT NULL").groupBy(
        normal_form("artist_name").alias("by_artist"), normal_form("title").alias("by_title")).agg(F.min("song_id").alias("song_id"))

    named = texts.join(songs, (F.col("its_artist") == F.col("by_artist")) & (F.col("its_song") == F.col("by_title")), "left")
    same = named.where("song_id IS NOT NULL").select("artist", "song", "plays", "song_id", F.lit(0).alias("edits"))
    other = named.where("song_id IS NULL").select(*texts.columns)

    found = None
    for (its, by), near in ((("its_artist", "by_artist"), ("its_song", "by_title")), (("its_song", "by_title"), ("its_artist", "by_artist"))):
        asked = songs.join(other.select(F.col(its).alias(by)).distinct(), by, "left_semi")
        pairs = near_pairs(other, asked, (its, by), near).select("artist", "song", "plays", "song_id", "edits")
        found = pairs if found is None else found.unionByName(pairs)
    best = found.groupBy("artist", "song", "plays").agg(F.min(F.struct("edits", "song_id")).alias("best"))
    return same.unionByName(best.select("artist", "song", "plays", "best.song_id", "best.edits"))


def suggest_catalog_matches(spark: SparkSession, folder: str) -> DataFrame:
    songs_stage = songs_stage_of(spark, folder)
    return suggest_catalog_matches_from(unmatched_plays_from(events_stage_of(spark, folder), songs_stage), songs_stage)
