import json
import math

from farecast.__main__ import main
from farecast.sources.versions import list_versions, load_version


def test_run_from_the_command_line(spark, sf001, tmp, capsys):
    assert main(["run", "--tables", sf001, "--out", f"{tmp}/out", "--stop-after", "prepare"]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert main(["run", "--tables", sf001, "--out", f"{tmp}/out", "--resume"]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["model_input_rows"] == first["model_input_rows"]
    assert summary["n_test"] == math.ceil(0.2 * summary["model_input_rows"])
    assert 0.0 < summary["r2_score"] <= 1.0


def test_missing_inputs_are_refused(capsys):
    assert main(["run", "--out", "/nonexistent"]) == 2


def test_stages_run_one_by_one_on_what_is_stored(spark, sf001, tmp, capsys):
    def run(*command):
        code = main([*command, "--out", f"{tmp}/out"])
        printed = capsys.readouterr()
        return json.loads(printed.out.strip().splitlines()[-1]) if code == 0 else printed.err

    assert "model_input" in run("model") and "shuttles" in run("report")
    prepared = run("prepare", "--tables", sf001)
    reports = run("report")
    first, second = run("model"), run("model")
    assert first["n_train"] + first["n_test"] == prepared["model_input"]
    assert second.pop("model_version") > first.pop("model_version") and first == second
    assert len(list_versions(spark, f"{tmp}/out/models")) == 2
    assert all(list_versions(spark, f"{tmp}/out/reports/{name}") == [version] for name, version in reports.items())
    own = run("model", "--table", f"{tmp}/out/model_input", "--features", "crew", "engines", "--test-size", "0.5")
    assert abs(own["n_train"] - own["n_test"]) <= 1 and own["r2_score"] < first["r2_score"]
    terms = load_version(spark, f"{tmp}/out/models")[1].collect()
    assert {r["term"] for r in terms} == {"intercept", "crew", "engines"}
