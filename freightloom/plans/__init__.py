"""Multi-step jobs for a scheduler to call: report refreshes, exports and end-to-end pipelines."""
