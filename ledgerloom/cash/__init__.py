"""Cash flow, accounts receivable and payment-to-sale matching."""
