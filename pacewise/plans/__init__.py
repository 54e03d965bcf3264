"""End-to-end plans: the pacing report, batch loads and the runnable jobs."""
