"""The star schema: one fact per flight, with date, airline and airport dimensions."""
