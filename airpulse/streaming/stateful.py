"""Stateful stream operators over device series (``applyInPandasWithState``).

First rising alert: devices are dealt into groups, and each group keeps its devices'
pending readings, the last final readings of each and the devices that have alerted. A
reading is final once none before it can still arrive in time: its event time is behind the
watermark, or will be when this micro-batch ends. A row is decided once the rows its frame
needs are final (two successors for the centred frame, none for the trailing frame).
The first qualifying row of a device is emitted once; later readings of it are ignored.

Silence alarm: each device keeps the event times it has not finished with; a reading
opens a silence when no reading follows within the gap, decided once the watermark
passes its time plus the gap. Event-time timeouts wake idle devices.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airpulse.functions import time as tf
from airpulse.streaming.readers import LATENESS

ALERT_SCHEMA = ("device_id long, ts timestamp, reading_id long, co2_ppm double, "
                "avg_window_co2_ppm double, avg_slope double")
ALERT_STATE = "held binary, alerted binary, released long"
HELD = np.dtype([("device_id", "i8"), ("ts", "i8"), ("reading_id", "i8"), ("co2_ppm", "f8")])
ARRIVED = np.dtype([*HELD.descr, ("received_at", "i8")])
NO_VALUE = np.iinfo(np.int64).min
DEVICE_GROUPS = 512
PACKED_SCHEMA = "device_group int, ts timestamp, readings binary"
READINGS_PER_ROW = 100
READINGS_AT_ONCE = 500_000


def _micros(times: pd.Series) -> np.ndarray:
    return times.astype("datetime64[us]").astype("int64").to_numpy()


def _frame_means(values: np.ndarray, rows: np.ndarray, before: int, after: int, start: np.ndarray) -> np.ndarray:
    """Mean of the non-null values from ``before`` rows back, but not before ``start``, to ``after`` rows ahead."""
    total, count = np.zeros(len(rows)), np.zeros(len(rows), np.int64)
    for place in range(-before, after + 1):
        at = rows + place
        value = np.where(at >= start, values[np.maximum(at, 0)], np.nan)
        there = ~np.isnan(value)
        total += np.where(there, value, 0)
        count += there
    return np.where(count > 0, total / np.maximum(count, 1), np.nan)


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    readings = pa.Table.from_batches(batches)
    groups = readings["device_group"].to_numpy()
    order = np.argsort(groups.astype(np.int16), kind="stable")  # short integers are sorted by radix
    groups, rows = groups[order], np.empty(len(order), ARRIVED)
    for name in ARRIVED.names:
        column = readings[name] if name == "co2_ppm" else readings[name].cast(pa.int64())
        rows[name] = column.fill_null(np.nan if name == "co2_ppm" else NO_VALUE).to_numpy()[order]
    place = np.arange(len(rows)) - np.searchsorted(groups, groups)
    cuts = np.flatnonzero(place % READINGS_PER_ROW == 0)
    ends = np.append(cuts, len(rows)).astype(np.int32) * np.int32(ARRIVED.itemsize)
    return pa.RecordBatch.from_arrays([
        pa.array(groups[cuts]),
        pa.array(np.maximum.reduceat(rows["ts"], cuts)).cast(pa.timestamp("us", "UTC")),
        pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())]),
    ], ["device_group", "ts", "readings"])


def pack_readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put up to ``READINGS_PER_ROW`` readings of a device group into one row, as ``ARRIVED`` bytes.

    The row's ``ts`` is that of the latest reading in it, so the watermark moves as it would
    with single readings.
    """
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= READINGS_AT_ONCE:
            yield _packed(waiting)
            waiting, count = [], 0
    if count:
        yield _packed(waiting)


def _arrivals(pdf: pd.DataFrame, device) -> np.ndarray:
    """The readings of a frame, packed or in plain columns, as ``ARRIVED`` rows."""
    if "readings" in pdf:
        return np.frombuffer(b"".join(pdf["readings"]), ARRIVED)
    rows = np.empty(len(pdf), ARRIVED)
    rows["device_id"] = pdf["device_id"] if "device_id" in pdf else device
    rows["ts"], rows["received_at"] = _micros(pdf["ts"]), _micros(pdf["received_at"])
    rows["reading_id"] = pdf["reading_id"]
    rows["co2_ppm"] = pdf["co2_ppm"].to_numpy(float, na_value=np.nan)  # null becomes NaN
    return rows


def _counting(rows: np.ndarray, watermark: int, alerted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The readings that count, as ``HELD`` rows, and their arrival times."""
    rows = rows[(rows["ts"] > watermark) & ~np.isin(rows["device_id"], alerted)]
    counting = np.empty(len(rows), HELD)
    for name in HELD.names:
        counting[name] = rows[name]
    return counting, rows["received_at"]


def alert_state_fn(threshold: float, before: int, after: int, lateness_us: int | None = None):
    """Build the function of one group of devices for a row frame ``[-before, after]``.

    All devices of the group are worked on together, as arrays in order of device and time.
    They come as ``pack_readings`` packs them or in plain columns; without a column
    ``device_id``, the rows belong to the device that the key names. Of rows with the same
    time, the one that arrived first counts; rows up to the watermark are late and do not
    count.

    The next watermark will be no further than ``lateness_us`` behind the latest reading, so
    rows before that are final at once. Otherwise a long micro-batch would be held whole, and
    Spark passes the held rows again with every part of a group's new ones.
    """
    context = before + after + 1  # one more for the difference to the row before a frame

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, alerted, released = state.get if state.exists else (b"", b"", 0)
        held, alerted = np.frombuffer(held, HELD), np.frombuffer(alerted, np.int64)
        watermark = state.getCurrentWatermarkMs() * 1000
        parts = [(held, np.full(len(held), NO_VALUE))]  # held rows came before all others
        parts += [_counting(_arrivals(pdf, key[0]), watermark, alerted) for pdf in pdfs if len(pdf)]
        rows, received = (np.concatenate(x) for x in zip(*parts))
        rows = rows[np.lexsort((rows["reading_id"], received, rows["ts"], rows["device_id"]))]
        devices, times = rows["device_id"], rows["ts"]
        rows = rows[np.append(True, (devices[1:] != devices[:-1]) | (times[1:] != times[:-1]))[:len(rows)]]

        if lateness_us is not None and len(rows):  # Spark's watermarks are whole milliseconds
            watermark = max(watermark, int(rows["ts"].max()) // 1000 * 1000 - lateness_us)
        final = rows["ts"] < watermark
        known, pending = rows[final], rows[~final]
        devices, values = known["device_id"], known["co2_ppm"]
        start, end = (np.searchsorted(devices, devices, side) for side in ("left", "right"))
        # Rows whose last successor has become final since the last call.
        decided = np.flatnonzero(np.arange(len(known)) + after < end)
        decided = decided[known["ts"][decided + after] >= released]
        change = np.diff(values, prepend=np.nan)
        change[start == np.arange(len(known))] = np.nan
        level, slope = (_frame_means(x, decided, before, after, start[decided]) for x in (values, change))
        rising = np.flatnonzero((level > threshold) & (slope > 0))
        new, first = np.unique(devices[decided[rising]], return_index=True)
        rising = rising[first]

        alerted = np.append(alerted, new)
        held = np.concatenate([known[end - np.arange(len(known)) <= context], pending])
        held = held[~np.isin(held["device_id"], new)]
        state.update((held.tobytes(), alerted.tobytes(), watermark))
        waiting = held["ts"][held["ts"] >= watermark]
        if len(waiting):
            state.setTimeoutTimestamp(int(waiting.min()) // 1000 + 1)
        if len(new):
            found = known[decided[rising]]
            yield pd.DataFrame({
                "device_id": new, "ts": pd.to_datetime(found["ts"], unit="us"), "reading_id": found["reading_id"],
                "co2_ppm": found["co2_ppm"], "avg_window_co2_ppm": level[rising], "avg_slope": slope[rising]})

    return fn


def first_alerts(readings: DataFrame, threshold: float = 1000.0, frame: tuple[int, int] = (-2, 2),
                 lateness: str = LATENESS) -> DataFrame:
    """Streaming first rising alert per device for a row frame (centred by default).

    A call of the Python function costs far more than a row, so devices share
    ``DEVICE_GROUPS`` groups instead of having one each. Readings are packed before the
    shuffle: Spark then shuffles, sorts and hands over a row for many readings, and a device
    that sends far more than others does not hold up its task.

    By default Spark measures a batch's bytes after every row it hands over. With
    ``spark.sql.execution.arrow.maxBytesPerBatch`` at 2147483647 it doesn't, which takes less
    than half the time; readings are short enough for the bound on rows alone.
    """
    r = (readings.select("device_id", "ts", "reading_id", "co2_ppm", "received_at",
                         F.pmod(F.hash("device_id"), F.lit(DEVICE_GROUPS)).alias("device_group"))
         .mapInArrow(pack_readings, PACKED_SCHEMA)
         .withWatermark("ts", lateness))
    (bound,) = readings.sparkSession.sql(f"SELECT INTERVAL '{lateness}'").first()
    return r.groupBy("device_group").applyInPandasWithState(
        alert_state_fn(threshold, -frame[0], frame[1], bound // dt.timedelta(microseconds=1)),
        ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout)


SILENCE_SCHEMA = "device_id long, silent_since timestamp, resumed_at timestamp"
SILENCE_STATE = "pending array<long>"


def silence_state_fn(gap_us: int):
    """Build the per-device function; repeated times count once and no row is looped over.

    Of the times within one gap's length, only the first and last are kept: no silence lies
    between them. So the state stays small, however often a device reports.
    """

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs() * 1000
        times = np.array(state.get[0] if state.exists else [], np.int64)
        for pdf in pdfs:
            new = _micros(pdf["ts"])
            times = np.union1d(times, new[new >= wm])
            change = np.diff(times // gap_us, prepend=-1, append=-1) != 0
            times = times[change[:-1] | change[1:]]
        final = times + gap_us < wm  # no reading inside (t, t + gap] can still arrive
        following = np.append(times[1:], np.iinfo(np.int64).max)
        silent = final & (following - times > gap_us)
        keep = times[~final].tolist()
        state.update((keep,))
        if keep:
            state.setTimeoutTimestamp((keep[0] + gap_us) // 1000 + 1)
        if silent.any():
            resumed = pd.Series(pd.to_datetime(following[silent], unit="us", errors="coerce"))
            yield pd.DataFrame({"device_id": int(key[0]), "silent_since": pd.to_datetime(times[silent], unit="us"),
                                "resumed_at": resumed})

    return fn


def stale_devices(readings: DataFrame, gap_minutes: int = 30, lateness: str = LATENESS) -> DataFrame:
    """Silences longer than ``gap_minutes`` of event time, one row each, emitted once final."""
    r = (readings.select("device_id", "ts").where(tf.clock_valid("ts"))
         .withWatermark("ts", lateness))
    return r.groupBy("device_id").applyInPandasWithState(
        silence_state_fn(gap_minutes * tf.MICROS_PER_MINUTE), SILENCE_SCHEMA, SILENCE_STATE,
        "append", GroupStateTimeout.EventTimeTimeout)

