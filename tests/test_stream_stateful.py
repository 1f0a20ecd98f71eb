from compare import assert_same, duck
from streams import split_by_seq
from tidepool.operators import config, running
from tidepool.sources.tables import read_table_stream
from tidepool.streaming import stateful


def test_sensor_alarms_with_restart(spark, folder):
    path, schema, write = split_by_seq(spark, folder, "sensor_readings", 4)
    write(0)
    job = stateful.SensorAlarms(spark)
    job.run(read_table_stream(spark, path, "sensor_readings", 1, schema))
    for i in (1, 2, 3):
        write(i)
    again = stateful.SensorAlarms(spark, root=job.root)
    got = again.run(read_table_stream(spark, path, "sensor_readings", 1, schema))
    assert_same(got, duck(folder, running.JUMP_ALARMS_SQL))


def test_history_survives_failed_delivery(spark, folder):
    path, schema, write = split_by_seq(spark, folder, "visits", 3)
    for i in range(3):
        write(i)
    fails = stateful.FailsOnce("x")
    job = stateful.UrlHistory(spark, deliver=fails)
    got = job.run(lambda: read_table_stream(spark, path, "visits", 1, schema), "0 seconds")
    assert fails.failed
    assert_same(got, duck(folder, stateful.HISTORY_SQL))


def test_config_stream_with_restart(spark, folder):
    path, schema, write = split_by_seq(spark, folder, "feed_lines", 3)
    write(0)
    job = stateful.ConfigStream(spark)
    job.run(read_table_stream(spark, path, "feed_lines", 1, schema))
    write(1)
    write(2)
    got = stateful.ConfigStream(spark, root=job.root).run(read_table_stream(spark, path, "feed_lines", 1, schema))
    assert_same(got, duck(folder, config.CONFIG_ASOF_SQL))


def test_registered_history_job(spark, small):
    assert_same(stateful.checkpointed_history_restart(spark, small), duck(small, stateful.HISTORY_SQL))
