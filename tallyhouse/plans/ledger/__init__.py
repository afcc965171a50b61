"""Sales ledger pipeline: computes revenue, rankings and manager bonuses from sheets with monthly sections."""
