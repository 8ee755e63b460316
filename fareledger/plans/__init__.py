"""The warehouse models: staging, booking states, the net bookings mart and the payment reconciliation."""
