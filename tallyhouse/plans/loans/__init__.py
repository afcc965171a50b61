"""Loan book analytics: scheduled versus actual repayments, and arrears trends."""
