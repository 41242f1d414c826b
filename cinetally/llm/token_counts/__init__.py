"""Count tokens with a finite-state transducer, without materializing them."""
