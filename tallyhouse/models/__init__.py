"""Models trained on wishes and consignment notes."""
