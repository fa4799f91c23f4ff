"""Edge cases of the per-hero statistics row, on small made-up battles."""

from __future__ import annotations

import datetime

from pyspark.sql import Row

from arenaflow.operators import attribution as attr
from arenaflow.operators import hero_stats as hs
from arenaflow.sources.tables import EVENT_LOGS

T0 = datetime.datetime(2026, 1, 1)
FRAME_COLS = dict(mp=0.0, ad=1.0, hp_regeneration=0.0, mp_regeneration=0.0, hast=0.0, ad_reduction=0.0,
                  ap_reduction=0.0, take_heal_rate=1.0, shield=0, crit=0.0, aspd=1.0, buffs="", landed_at=T0)


def _stats(spark, left, right, frames, damage, dim):
    battles = spark.createDataFrame([Row(battle_id=1, left_id=left, right_id=right)])
    frame_df = spark.createDataFrame([Row(battle_id=1, seq=s, frame=f, pos=p, side=sd, actor_id=a, actor_type=1,
                                          state=1, hp=100.0, max_hp=100.0, buff_effects=e, **FRAME_COLS)
                                      for s, f, p, sd, a, e in frames])
    dmg = spark.createDataFrame([Row(battle_id=1, seq=s, frame=f, source_pos=p, target_pos=6, damage=d,
                                     damage_id=i, is_hit=True, is_crit=False, is_killed=False, source_actor_type=1,
                                     target_actor_type=1) for s, f, p, d, i in damage],
                                "battle_id bigint, seq int, frame int, source_pos int, target_pos int, damage double, "
                                "damage_id bigint, is_hit boolean, is_crit boolean, is_killed boolean, "
                                "source_actor_type int, target_actor_type int")
    empty = {k: spark.createDataFrame([], "battle_id bigint, seq int, frame int, source_pos int, target_pos int, "
                                          "damage double, heal double, energy_recovery double, energy_recovery_type int, "
                                          "skill_id string")
             for k in EVENT_LOGS}
    logs = {k: attr.event_records(dmg if k == "damage_log" else empty[k], battles, k) for k in EVENT_LOGS}
    skill_dim = spark.createDataFrame(dim, "damage_id bigint, skill_id bigint")
    return hs.battle_hero_stats(attr.decode_roster(battles), attr.exclude_summons(frame_df, battles), logs,
                                skill_dim).collect()


def test_slot_nine_unknown_damage_and_short_fights(spark):
    # Hero 10000001 at position 1 fights 20 frames: under one whole second, so its rates are null.
    frames = [(1, 1, 1, 1, 10000001, ""), (2, 20, 1, 1, 10000001, "4:1")]
    damage = [(1, 5, 1, 40.0, 901), (2, 6, 1, 60.0, 999)]
    rows = _stats(spark, "01--------", "----------", frames, damage, [(901, 1200109)])
    (a,) = rows
    assert a.accum_damage == 100.0 and a.damage_persec is None and a.valid_damage_persec is None
    assert a.skill9_accum_damage == 40.0 and a.skill9_damage_cast_count == 1 and a.skill9_damage_persec is None
    assert a.invalid_fight_time == 0 and a.valid_fight_time == 20


def test_hero_fielded_twice_gives_two_equal_rows(spark):
    frames = [(1, 1, 1, 1, 10000007, ""), (2, 1, 2, 1, 10000007, ""), (3, 60, 1, 1, 10000007, ""),
              (4, 61, 6, -1, 10000007, "")]
    rows = _stats(spark, "0707------", "07--------", frames, [(1, 5, 2, 30.0, 1)], [(1, 1000100)])
    left = [r for r in rows if r.side == 1]
    right = [r for r in rows if r.side == -1]
    assert len(left) == 2 and left[0] == left[1]
    assert left[0].accum_damage == 30.0 and left[0].last_frame == 60 and left[0].damage_persec == "15.00"
    assert len(right) == 1 and right[0].accum_damage is None and right[0].last_frame == 61


def test_disabled_on_first_frame_starts_the_interval(spark):
    frames = [(1, 0, 1, 1, 10000001, "6:1"), (2, 30, 1, 1, 10000001, ""), (3, 90, 1, 1, 10000001, "")]
    (a,) = _stats(spark, "01--------", "----------", frames, [], [(1, 1)])
    assert (a.invalid_fight_time, a.valid_fight_time) == (30, 60)
