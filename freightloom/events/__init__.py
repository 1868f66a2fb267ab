"""Parse message payloads into cleaned event rows, and serialize typed events back to payloads."""
