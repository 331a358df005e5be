from unittest import mock

from tierline.sources.rest import http_fetcher


def test_lost_connection_is_a_failed_attempt_and_retries_wait():
    fetch = http_fetcher("http://localhost/users", pause_s=3)
    with mock.patch("urllib.request.urlopen", side_effect=TimeoutError("timed out")), mock.patch("time.sleep") as sleep:
        assert [fetch(1, attempt)[:2] for attempt in (1, 2, 3)] == [(0, "timed out")] * 3
    assert [call.args[0] for call in sleep.call_args_list] == [3, 6]
