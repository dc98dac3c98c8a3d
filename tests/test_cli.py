"""The command line runs a job with the recommended session settings."""

import subprocess
import sys
from pathlib import Path


def test_command_line_prints_a_job(tmp_path, data_root):
    repo = Path(__file__).resolve().parent.parent
    result = subprocess.run(
        [sys.executable, "-m", "icuflow", "severity_distribution", f"{data_root}/sf0.001", "--master", "local[2]",
         "--out", str(tmp_path / "layers")],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "total_sofa_score" in result.stdout and "stays" in result.stdout


def test_command_line_rejects_unknown_jobs(tmp_path, data_root):
    repo = Path(__file__).resolve().parent.parent
    result = subprocess.run(
        [sys.executable, "-m", "icuflow", "no_such_job", f"{data_root}/sf0.001"], cwd=repo, capture_output=True, text=True, timeout=120
    )
    assert result.returncode != 0 and "unknown job" in result.stderr
