from rentlens.__main__ import jobs, main


def test_cli_lists_every_job_family(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    for name in ("market.hourly_quartiles", "ingest.upsert_listings", "training_data.training_set",
                 "models.train_rent_model", "scoring.score_listings", "monitoring.latency_quantiles",
                 "streams.stream_ingest"):
        assert name in names
    assert set(names) == set(jobs())


def test_cli_runs_a_job(spark, sf_small, tmp_path):
    out = str(tmp_path / "segments")
    main(["run", "market.price_segments", sf_small, "--output", out])
    assert spark.read.parquet(out).count() == 5
