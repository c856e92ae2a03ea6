"""Reference process model for claim handling."""

FIRST_STEP = "Submit"
RETURN_STEP = "Return"
FINAL_STEPS = ("Receipt", "Close")

# Allowed transitions from each step.
NEXT_STEPS = {
    "Submit": ("Capture",),
    "Capture": ("Return", "Assess"),
    "Return": ("Submit",),
    "Assess": ("Payout", "Notify"),
    "Payout": ("Receipt",),
    "Notify": ("Close",),
}

# Order a claim's steps by event time, regardless of when they arrived in the log.
STEP_ORDER = ("occurred_at", "step_id")
