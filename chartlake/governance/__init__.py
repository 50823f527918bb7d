"""Purpose-based consent, consent-filtered patient views, and access auditing."""
